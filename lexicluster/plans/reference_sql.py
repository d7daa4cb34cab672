"""DuckDB SQL stating what the corpus jobs return, used to test them.

Each constant is one complete query over the tables registered as views
under their own names (review_lines, documents, reviews, ...).  The SQL is
written independently of the Spark plans: distances, for example, are summed
over the union of the two sparse supports instead of through norms.
"""

from __future__ import annotations

# Cleaning, tokenising and the more-than-50-words filter, as CTEs over a
# source of (doc_id, text).
_PREPARED_FROM = r"""
docs AS ({source}),
stripped AS (
  SELECT doc_id, regexp_replace(text, '[^\p{{L}}\p{{N}}_ \t\n\r\f]', '', 'g') AS text FROM docs),
lowered AS (SELECT doc_id, lower(text) AS text FROM stripped),
toks AS (
  SELECT doc_id,
         list_filter(string_split_regex(coalesce(text, ''), '[ \t\n\r\f]+'), lambda x: x <> '') AS tokens
  FROM lowered),
kept AS (SELECT doc_id, tokens FROM toks WHERE len(tokens) > 50)
"""

# Term counts, document frequency, idf and TF-IDF of the kept corpus.
_FEATURES_FROM = _PREPARED_FROM + r""",
exploded AS (SELECT doc_id, unnest(tokens) AS term FROM kept),
counts AS (SELECT doc_id, term, count(*)::DOUBLE AS weight FROM exploded GROUP BY doc_id, term),
n_kept AS (SELECT count(*)::DOUBLE AS n FROM kept),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM counts GROUP BY term),
idf_ln AS (SELECT term, df, ln(n / df) AS idf FROM dfs, n_kept),
idf_log10 AS (SELECT term, df, log10(n / df) AS idf FROM dfs, n_kept),
tf AS (SELECT doc_id, term, weight / max(weight) OVER (PARTITION BY doc_id) AS weight FROM counts),
tfidf_ln AS (SELECT tf.doc_id, tf.term, tf.weight * i.idf AS weight FROM tf JOIN idf_ln i USING (term)),
tfidf_log10 AS (SELECT tf.doc_id, tf.term, tf.weight * i.idf AS weight FROM tf JOIN idf_log10 i USING (term)),
vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_id FROM dfs)
"""

_LINES = "SELECT line_no AS doc_id, value AS text FROM review_lines"
_DOCUMENTS = "SELECT doc_id, text FROM documents"

_PREPARED = _PREPARED_FROM.format(source=_LINES)
_FEATURES = _FEATURES_FROM.format(source=_LINES)

# The first five kept documents in seeded MD5 order become centroids 0..4,
# copied from the features table named by {x}.
_SEEDS = r""",
seed_docs AS (
  SELECT doc_id, (row_number() OVER (ORDER BY md5('20181031:' || doc_id::VARCHAR), doc_id) - 1)::INTEGER
         AS cluster_id
  FROM kept QUALIFY cluster_id < 5),
seed_rows AS (
  SELECT s.cluster_id, s.doc_id, f.term, f.weight
  FROM seed_docs s JOIN {x} f USING (doc_id) WHERE f.weight <> 0),
seeds AS (
  SELECT * FROM seed_rows
  UNION ALL
  SELECT s.cluster_id, s.doc_id, NULL, 0.0 FROM seed_docs s
  WHERE s.doc_id NOT IN (SELECT doc_id FROM seed_rows))
"""

# Squared and L1 distances of every kept document to every seed, summed over
# the union of supports: the document's terms, plus the centroid's terms the
# document lacks.
_DISTANCES = r""",
cent AS (SELECT cluster_id, term, weight FROM seeds WHERE term IS NOT NULL),
cids AS (SELECT DISTINCT cluster_id FROM seeds),
pairs AS (SELECT k.doc_id, c.cluster_id FROM kept k, cids c),
doc_side AS (
  SELECT p.doc_id, p.cluster_id,
         sum((x.weight - coalesce(c.weight, 0)) ^ 2) AS sq,
         sum(abs(x.weight - coalesce(c.weight, 0))) AS l1
  FROM pairs p JOIN {x} x ON x.doc_id = p.doc_id
  LEFT JOIN cent c ON c.cluster_id = p.cluster_id AND c.term = x.term
  GROUP BY p.doc_id, p.cluster_id),
cent_side AS (
  SELECT p.doc_id, p.cluster_id, sum(c.weight ^ 2) AS sq, sum(abs(c.weight)) AS l1
  FROM pairs p JOIN cent c ON c.cluster_id = p.cluster_id
  WHERE NOT EXISTS (SELECT 1 FROM {x} x WHERE x.doc_id = p.doc_id AND x.term = c.term)
  GROUP BY p.doc_id, p.cluster_id),
dist AS (
  SELECT p.doc_id, p.cluster_id,
         coalesce(d.sq, 0) + coalesce(c.sq, 0) AS sq,
         coalesce(d.l1, 0) + coalesce(c.l1, 0) AS l1
  FROM pairs p
  LEFT JOIN doc_side d USING (doc_id, cluster_id)
  LEFT JOIN cent_side c USING (doc_id, cluster_id)),
nearest AS (
  SELECT doc_id, cluster_id, sq AS sq_dist FROM dist
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(sq, 6), cluster_id) = 1)
"""

# Mean of each cluster's members over the features {x}, absent terms 0.
_UPDATE = r""",
sizes AS (SELECT cluster_id, count(*) AS size FROM nearest GROUP BY cluster_id),
sums AS (
  SELECT n.cluster_id, x.term, sum(x.weight) AS total
  FROM nearest n JOIN {x} x USING (doc_id) GROUP BY n.cluster_id, x.term),
moved AS (
  SELECT s.cluster_id, s.term, s.total / z.size AS weight
  FROM sums s JOIN sizes z USING (cluster_id) WHERE s.total <> 0),
updated AS (
  SELECT * FROM moved
  UNION ALL
  SELECT cluster_id, NULL, 0.0 FROM sizes WHERE cluster_id NOT IN (SELECT cluster_id FROM moved))
"""

CORPUS_SCAN = "SELECT line_no AS doc_id, value AS text FROM review_lines"

STRIP_SPECIAL = ("WITH " + _PREPARED + " SELECT doc_id, text FROM stripped")

LOWERCASE = ("WITH " + _PREPARED + " SELECT doc_id, text FROM lowered")

TOKENIZE = ("WITH " + _PREPARED + " SELECT doc_id, tokens FROM toks")

TOKENIZE_KEEP_EMPTY = r"""
SELECT line_no AS doc_id,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM review_lines
"""

MIN_WORDS_FILTER = ("WITH " + _PREPARED + " SELECT doc_id, tokens FROM kept")

CORPUS_STATS = ("WITH " + _FEATURES + r"""
SELECT (SELECT count(*) FROM kept)::BIGINT AS n_docs,
       (SELECT count(*) FROM dfs)::BIGINT AS n_terms,
       (SELECT coalesce(sum(len(tokens)), 0) FROM kept)::BIGINT AS n_tokens
""")

VOCABULARY = ("WITH " + _FEATURES + " SELECT term FROM dfs")

VOCAB_INDEX = ("WITH " + _FEATURES + " SELECT term, term_id FROM vocab")

DOC_TERM_SETS = ("WITH " + _FEATURES + r"""
SELECT c.doc_id, list_sort(list(v.term_id)) AS term_ids
FROM counts c JOIN vocab v USING (term) GROUP BY c.doc_id
""")

CORPUS_TERM_COUNTS = ("WITH " + _FEATURES +
                      " SELECT term, sum(weight)::BIGINT AS total FROM counts GROUP BY term")

DOCUMENT_FREQUENCY = ("WITH " + _FEATURES + " SELECT term, df FROM dfs")

TERM_COUNTS = ("WITH " + _FEATURES + " SELECT doc_id, term, weight FROM counts")

MAX_NORM_TF = ("WITH " + _FEATURES + " SELECT doc_id, term, weight FROM tf")

IDF_LN = ("WITH " + _FEATURES + " SELECT term, df, idf FROM idf_ln")

IDF_LOG10 = ("WITH " + _FEATURES + " SELECT term, df, idf FROM idf_log10")

TFIDF_LN = ("WITH " + _FEATURES + " SELECT doc_id, term, weight FROM tfidf_ln")

TFIDF_LOG10 = ("WITH " + _FEATURES + " SELECT doc_id, term, weight FROM tfidf_log10")

L2_NORMALIZE = ("WITH " + _FEATURES + r"""
SELECT doc_id, term,
       CASE WHEN sum(weight * weight) OVER (PARTITION BY doc_id) = 0 THEN 0.0
            ELSE weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) END AS weight
FROM tfidf_ln
""")

FEATURE_VECTORS = ("WITH " + _FEATURES + r""",
packed AS (
  SELECT t.doc_id, list(v.term_id ORDER BY v.term_id) AS indices,
         list(t.weight ORDER BY v.term_id) AS "values"
  FROM tfidf_log10 t JOIN vocab v USING (term) WHERE t.weight <> 0 GROUP BY t.doc_id)
SELECT k.doc_id, (SELECT count(*) FROM vocab)::INTEGER AS size,
       coalesce(p.indices, []::INTEGER[]) AS indices,
       coalesce(p."values", []::DOUBLE[]) AS "values"
FROM kept k LEFT JOIN packed p USING (doc_id)
""")

DENSE_COUNTS_TOP_TERMS = ("WITH " + _FEATURES + r""",
small AS (SELECT term FROM dfs ORDER BY df DESC, term LIMIT 100),
grid AS (SELECT k.doc_id, s.term FROM kept k, small s)
SELECT g.doc_id, list(coalesce(c.weight, 0.0) ORDER BY g.term) AS "values"
FROM grid g LEFT JOIN counts c USING (doc_id, term)
GROUP BY g.doc_id
""")

SEED_CENTROIDS = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                  " SELECT cluster_id, doc_id, term, weight FROM seeds")

SPARSE_SQ_DISTANCE = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                      _DISTANCES.format(x="tfidf_ln") +
                      " SELECT doc_id, cluster_id, sq AS dist FROM dist")

EUCLIDEAN_DISTANCE = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                      _DISTANCES.format(x="tfidf_ln") +
                      " SELECT doc_id, cluster_id, sqrt(sq) AS dist FROM dist")

ASSIGN_NEAREST = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                  _DISTANCES.format(x="tfidf_ln") +
                  " SELECT doc_id, cluster_id, sq_dist FROM nearest")

ASSIGN_MANHATTAN = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                    _DISTANCES.format(x="tfidf_ln") + r"""
SELECT doc_id, cluster_id, l1 AS l1_dist FROM dist
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(l1, 6), cluster_id) = 1
""")

CENTROID_UPDATE = ("WITH " + _FEATURES + _SEEDS.format(x="tfidf_ln") +
                   _DISTANCES.format(x="tfidf_ln") + _UPDATE.format(x="tfidf_ln") +
                   " SELECT cluster_id, term, weight FROM updated")

LLOYD_STEP = ("WITH " + _FEATURES + _SEEDS.format(x="counts") +
              _DISTANCES.format(x="counts") + _UPDATE.format(x="counts") +
              " SELECT cluster_id, term, weight FROM updated")

CORPUS_SINK_ROUNDTRIP = ("WITH " + _PREPARED +
                         " SELECT array_to_string(tokens, ' ') AS value FROM kept")

TFIDF_FEATURES_JOB = IDF_LN

BY_QUERY = {
    "corpus_scan": CORPUS_SCAN,
    "strip_special": STRIP_SPECIAL,
    "lowercase": LOWERCASE,
    "tokenize": TOKENIZE,
    "tokenize_keep_empty": TOKENIZE_KEEP_EMPTY,
    "min_words_filter": MIN_WORDS_FILTER,
    "corpus_stats": CORPUS_STATS,
    "vocabulary": VOCABULARY,
    "vocab_index": VOCAB_INDEX,
    "doc_term_sets": DOC_TERM_SETS,
    "corpus_term_counts": CORPUS_TERM_COUNTS,
    "document_frequency": DOCUMENT_FREQUENCY,
    "term_counts": TERM_COUNTS,
    "max_norm_tf": MAX_NORM_TF,
    "idf_ln": IDF_LN,
    "idf_log10": IDF_LOG10,
    "tfidf_ln": TFIDF_LN,
    "tfidf_log10": TFIDF_LOG10,
    "l2_normalize": L2_NORMALIZE,
    "feature_vectors": FEATURE_VECTORS,
    "dense_counts_top_terms": DENSE_COUNTS_TOP_TERMS,
    "seed_centroids": SEED_CENTROIDS,
    "sparse_sq_distance": SPARSE_SQ_DISTANCE,
    "euclidean_distance": EUCLIDEAN_DISTANCE,
    "assign_nearest": ASSIGN_NEAREST,
    "assign_manhattan": ASSIGN_MANHATTAN,
    "centroid_update": CENTROID_UPDATE,
    "lloyd_step": LLOYD_STEP,
    "corpus_sink_roundtrip": CORPUS_SINK_ROUNDTRIP,
    "tfidf_features_job": TFIDF_FEATURES_JOB,
}
