"""DuckDB SQL stating what the Lloyd k-means jobs return, used to test them.

One recursive query runs the loop for every k at once: the working table
holds the centroids (k, round, cluster_id, term, weight) of one round, and
each step assigns every kept document to its nearest centroid (squared
distance over the union of supports, compared rounded to 6 decimals, ties to
the lowest id) and replaces the centroids by their members' means (absent
terms 0; a cluster without members vanishes; an all-zero mean is one row
with a null term).  It stops after the requested number of updates.
"""

from __future__ import annotations

from lexicluster.plans.reference_sql import _DOCUMENTS, _FEATURES_FROM, _LINES

# Squared distance of every document to every centroid of a centroid table
# {c} keyed by (kk, r, cluster_id), over the union of supports:
# the shared terms, the document's other terms and the centroid's other terms.
_DISTANCES = r"""
{name}_norms AS (SELECT kk, r, cluster_id, coalesce(sum(weight * weight), 0) AS c2
                 FROM {c} GROUP BY kk, r, cluster_id),
{name}_shared AS (
  SELECT c.kk, c.r, c.cluster_id, x.doc_id,
         sum((x.weight - c.weight) ^ 2) AS both_sq, sum(x.weight ^ 2) AS x_sq,
         sum(c.weight ^ 2) AS c_sq
  FROM feats x JOIN {c} c ON c.term = x.term
  GROUP BY c.kk, c.r, c.cluster_id, x.doc_id),
{name}_dist AS (
  SELECT n.kk, n.r, n.cluster_id, d.doc_id,
         greatest(coalesce(s.both_sq, 0) + (d.x2 - coalesce(s.x_sq, 0))
                  + (n.c2 - coalesce(s.c_sq, 0)), 0) AS sq
  FROM {name}_norms n CROSS JOIN doc_norms d
  LEFT JOIN {name}_shared s
    ON s.kk = n.kk AND s.r = n.r AND s.cluster_id = n.cluster_id AND s.doc_id = d.doc_id),
{name}_nearest AS (
  SELECT kk, r, doc_id, cluster_id, sq FROM {name}_dist
  QUALIFY row_number() OVER (PARTITION BY kk, r, doc_id ORDER BY round(sq, 6), cluster_id) = 1)
"""

_LLOYD = r""",
feats AS (SELECT doc_id, term, weight FROM {features}),
doc_norms AS (SELECT doc_id, sum(weight * weight) AS x2 FROM feats GROUP BY doc_id),
ks AS (SELECT unnest({ks}) AS kk),
seed_order AS (
  SELECT doc_id, (row_number() OVER (ORDER BY md5('20181031:' || doc_id::VARCHAR), doc_id) - 1)::INTEGER
         AS pos
  FROM kept),
seed_docs AS (SELECT ks.kk, s.pos AS cluster_id, s.doc_id FROM ks JOIN seed_order s ON s.pos < ks.kk
              WHERE ks.kk <= (SELECT count(*) FROM kept)),
seed_rows AS (
  SELECT s.kk, s.cluster_id, f.term, f.weight
  FROM seed_docs s JOIN feats f USING (doc_id) WHERE f.weight <> 0),
seeds AS (
  SELECT kk, 0 AS r, cluster_id, term, weight FROM seed_rows
  UNION ALL
  SELECT kk, 0, cluster_id, NULL, 0.0 FROM seed_docs s
  WHERE NOT EXISTS (SELECT 1 FROM seed_rows x WHERE x.kk = s.kk AND x.cluster_id = s.cluster_id)),
lloyd(kk, r, cluster_id, term, weight) AS (
  SELECT kk, r, cluster_id, term, weight FROM seeds
  UNION ALL
  SELECT * FROM (
    WITH cur AS (SELECT * FROM lloyd),
    """ + _DISTANCES.format(name="step", c="cur") + r""",
    sizes AS (SELECT kk, r, cluster_id, count(*) AS size FROM step_nearest GROUP BY ALL),
    sums AS (
      SELECT n.kk, n.r, n.cluster_id, x.term, sum(x.weight) AS total
      FROM step_nearest n JOIN feats x USING (doc_id) GROUP BY ALL),
    moved AS (
      SELECT s.kk, s.r, s.cluster_id, s.term, s.total / z.size AS weight
      FROM sums s JOIN sizes z USING (kk, r, cluster_id) WHERE s.total <> 0)
    SELECT kk, r + 1, cluster_id, term, weight FROM moved
    UNION ALL
    SELECT kk, r + 1, cluster_id, NULL, 0.0 FROM sizes z
    WHERE NOT EXISTS (SELECT 1 FROM moved m WHERE m.kk = z.kk AND m.cluster_id = z.cluster_id))
  WHERE (SELECT max(r) FROM lloyd) < {iterations}),
""" + _DISTANCES.format(name="all", c="lloyd") + r""",
final_centroids AS (SELECT * FROM lloyd WHERE r = {iterations}),
final AS (SELECT kk, doc_id, cluster_id, sq AS sq_dist FROM all_nearest WHERE r = {iterations}),
ranked AS (
  SELECT kk, cluster_id, term, weight,
         row_number() OVER (PARTITION BY kk, cluster_id ORDER BY round(weight, 9) DESC, term)
           AS rank
  FROM final_centroids WHERE term IS NOT NULL AND weight <> 0
  QUALIFY rank <= 10),
stats AS (SELECT kk, cluster_id, count(*)::BIGINT AS size, sum(sq_dist) AS error
          FROM final GROUP BY kk, cluster_id),
report AS (
  SELECT s.kk, s.cluster_id, s.size, s.error,
         coalesce((SELECT list(t.term ORDER BY t.rank DESC) FROM ranked t
                   WHERE t.kk = s.kk AND t.cluster_id = s.cluster_id), []::VARCHAR[]) AS terms
  FROM stats s)
"""


def _lloyd(source: str, features: str, iterations: int, ks=(5,)) -> str:
    return ("WITH RECURSIVE " + _FEATURES_FROM.format(source=source)
            + _LLOYD.format(features=features, iterations=iterations,
                            ks="[" + ", ".join(str(k) for k in ks) + "]"))


_TFIDF_20 = _lloyd(_LINES, "tfidf_ln", 20)
_COUNTS_20 = _lloyd(_LINES, "counts", 20)

KMEANS_TFIDF = _TFIDF_20 + " SELECT doc_id, cluster_id, sq_dist FROM final"

KMEANS_COUNTS = _COUNTS_20 + " SELECT doc_id, cluster_id, sq_dist FROM final"

CLUSTER_SIZES = _TFIDF_20 + " SELECT cluster_id, size FROM stats"

CLUSTER_ERRORS = _TFIDF_20 + " SELECT cluster_id, error FROM stats"

WSSE = _TFIDF_20 + " SELECT coalesce(sum(sq_dist), 0.0) AS wsse FROM final"

TOP_TERMS = (_TFIDF_20 +
             " SELECT cluster_id, rank::INTEGER AS rank, term, weight FROM ranked")

CLUSTER_REPORT = (_TFIDF_20 + r"""
SELECT 'TF-IDF' AS algorithm, (SELECT sum(error) FROM stats) AS wsse,
       cluster_id, size, error, terms
FROM report
""")

WSSE_BY_ROUND = (_TFIDF_20 + r"""
SELECT n.r::INTEGER AS round,
       (SELECT count(DISTINCT cluster_id) FROM lloyd l WHERE l.r = n.r)::INTEGER AS n_clusters,
       sum(n.sq) AS wsse
FROM all_nearest n GROUP BY n.r
""")

KMEANS_K_SWEEP = (_lloyd(_LINES, "tfidf_ln", 20, ks=range(2, 11)) + r"""
SELECT kk::INTEGER AS k, count(DISTINCT cluster_id)::INTEGER AS n_clusters, sum(sq_dist) AS wsse
FROM final GROUP BY kk
""")

SPARSE_KMEANS_CENTROIDS_JOB = (_COUNTS_20 +
                               " SELECT cluster_id, term, weight FROM final_centroids")

MINIMUM_SLICE_DOCUMENTS = (_lloyd(_DOCUMENTS, "tfidf_ln", 3) +
                           " SELECT cluster_id, size, error, terms FROM report")

_DOCS_COUNTS_3 = _lloyd(_DOCUMENTS, "counts", 3)
_DOCS_COUNTS_20 = _lloyd(_DOCUMENTS, "counts", 20)

KMEANS_COUNTS_DOCUMENTS = (
    "SELECT * FROM (" + _DOCS_COUNTS_3 +
    " SELECT 3 AS updates, cluster_id, size, error FROM stats)"
    " UNION ALL SELECT * FROM (" + _DOCS_COUNTS_20 +
    " SELECT 20 AS updates, cluster_id, size, error FROM stats)")

BY_QUERY = {
    "kmeans_tfidf": KMEANS_TFIDF,
    "kmeans_counts": KMEANS_COUNTS,
    "cluster_sizes": CLUSTER_SIZES,
    "cluster_errors": CLUSTER_ERRORS,
    "wsse": WSSE,
    "top_terms": TOP_TERMS,
    "cluster_report": CLUSTER_REPORT,
    "wsse_by_round": WSSE_BY_ROUND,
    "kmeans_k_sweep": KMEANS_K_SWEEP,
    "sparse_kmeans_centroids_job": SPARSE_KMEANS_CENTROIDS_JOB,
    "minimum_slice_documents": MINIMUM_SLICE_DOCUMENTS,
    "kmeans_counts_documents": KMEANS_COUNTS_DOCUMENTS,
}


# The same loop over the prepared reviews, documents keyed by review_id.
def _review_corpus() -> str:
    from lexicluster.plans.review_sql import PREPARE_CORPUS

    return f"SELECT review_id AS doc_id, value AS text FROM ({PREPARE_CORPUS})"


_REVIEWS_TFIDF_20 = _lloyd(_review_corpus(), "tfidf_ln", 20)

# Flattened report of the end-to-end review clustering (one row per cluster).
CLUSTER_REVIEWS_END_TO_END_FLAT = (_REVIEWS_TFIDF_20 + r"""
SELECT 'TF-IDF' AS algorithm, (SELECT sum(error) FROM stats) AS wsse,
       cluster_id, size, error, terms
FROM report
""")

CLUSTER_STAR_PROFILE = (_REVIEWS_TFIDF_20 + r""",
latest AS (
  SELECT DISTINCT review_id, stars, business_id FROM reviews
  QUALIFY date = max(date) OVER (PARTITION BY review_id)),
members AS (
  SELECT f.cluster_id, l.stars, l.business_id
  FROM final f JOIN latest l ON l.review_id = f.doc_id)
SELECT cluster_id::INTEGER AS cluster_id, count(*)::BIGINT AS size,
       count(*) FILTER (WHERE stars BETWEEN 1 AND 5)::BIGINT AS rated,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS avg_stars,
       count(DISTINCT business_id)::BIGINT AS businesses,
       count(DISTINCT business_id) FILTER (
         WHERE business_id IN (SELECT business_id FROM businesses))::BIGINT AS known_businesses
FROM members GROUP BY cluster_id
""")

# Flattened reports of the W and T jobs over the corpus table, and of T with
# each document scaled to unit length.
CLUSTER_TFIDF_REPORT_FLAT = CLUSTER_REPORT

CLUSTER_COUNTS_REPORT_FLAT = (_COUNTS_20 + r"""
SELECT 'K-means' AS algorithm, (SELECT sum(error) FROM stats) AS wsse,
       cluster_id, size, error, terms
FROM report
""")

_L2_FEATURES = r"""(
  SELECT doc_id, term,
         CASE WHEN sum(weight * weight) OVER (PARTITION BY doc_id) = 0 THEN 0.0
              ELSE weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) END AS weight
  FROM tfidf_ln)"""

CLUSTER_TFIDF_NORMALIZED_REPORT_FLAT = (_lloyd(_LINES, _L2_FEATURES, 20) + r"""
SELECT 'TF-IDF' AS algorithm, (SELECT sum(error) FROM stats) AS wsse,
       cluster_id, size, error, terms
FROM report
""")

BY_QUERY["cluster_star_profile"] = CLUSTER_STAR_PROFILE

# Report-shaped jobs, compared after flattening their single report row.
FLAT_REPORTS = {
    "cluster_tfidf_report": CLUSTER_TFIDF_REPORT_FLAT,
    "cluster_counts_report": CLUSTER_COUNTS_REPORT_FLAT,
    "cluster_tfidf_normalized_report": CLUSTER_TFIDF_NORMALIZED_REPORT_FLAT,
    "cluster_reviews_end_to_end": CLUSTER_REVIEWS_END_TO_END_FLAT,
    "kmeans_restart": CLUSTER_TFIDF_REPORT_FLAT,
    "report_json_roundtrip": CLUSTER_TFIDF_REPORT_FLAT,
}


# Each distinct long-enough upsert of the change feed scored against the
# final TF-IDF centroids of the corpus table: tf over all its tokens, the
# corpus idf (unknown terms dropped), nearest centroid by the usual rule.
STREAM_ASSIGN_REVIEWS = (_TFIDF_20 + r""",
changes AS (
  SELECT DISTINCT update_id, review_id, text FROM review_updates WHERE op = 'upsert'),
change_tokens AS (
  SELECT update_id, review_id,
         list_filter(string_split_regex(lower(regexp_replace(coalesce(text, ''),
             '[^\p{L}\p{N}_ \t\n\r\f]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '') AS tokens
  FROM changes),
long_changes AS (SELECT * FROM change_tokens WHERE len(tokens) > 50),
change_counts AS (
  SELECT update_id, term, count(*)::DOUBLE AS n
  FROM (SELECT update_id, unnest(tokens) AS term FROM long_changes) GROUP BY ALL),
change_tf AS (
  SELECT update_id, term, n / max(n) OVER (PARTITION BY update_id) AS tf FROM change_counts),
change_feats AS (
  SELECT t.update_id, t.term, t.tf * i.idf AS weight FROM change_tf t JOIN idf_ln i USING (term)),
change_norms AS (
  SELECT c.update_id, coalesce(sum(f.weight * f.weight), 0) AS x2
  FROM long_changes c LEFT JOIN change_feats f USING (update_id) GROUP BY c.update_id),
cent_norms AS (
  SELECT cluster_id, coalesce(sum(weight * weight), 0) AS c2 FROM final_centroids GROUP BY cluster_id),
change_shared AS (
  SELECT f.update_id, c.cluster_id, sum((f.weight - c.weight) ^ 2) AS both_sq,
         sum(f.weight ^ 2) AS x_sq, sum(c.weight ^ 2) AS c_sq
  FROM change_feats f JOIN final_centroids c ON c.term = f.term GROUP BY ALL),
change_dist AS (
  SELECT d.update_id, n.cluster_id,
         greatest(coalesce(s.both_sq, 0) + (d.x2 - coalesce(s.x_sq, 0))
                  + (n.c2 - coalesce(s.c_sq, 0)), 0) AS sq
  FROM change_norms d CROSS JOIN cent_norms n
  LEFT JOIN change_shared s ON s.update_id = d.update_id AND s.cluster_id = n.cluster_id)
SELECT d.update_id, c.review_id, d.cluster_id::INTEGER AS cluster_id, d.sq AS sq_dist
FROM change_dist d JOIN long_changes c USING (update_id)
QUALIFY row_number() OVER (PARTITION BY d.update_id ORDER BY round(d.sq, 6), d.cluster_id) = 1
""")

BY_QUERY["stream_assign_reviews"] = STREAM_ASSIGN_REVIEWS


# The loop started from given centroids {init} (cluster_id, term, weight)
# instead of hash-order seeds; cluster ids are kept.
_SEED_BLOCK = _LLOYD[_LLOYD.index("ks AS ("):_LLOYD.index("lloyd(kk, r, cluster_id, term, weight) AS (")]
_LLOYD_FROM_INIT = _LLOYD.replace(_SEED_BLOCK, r"""ks AS (SELECT 5 AS kk),
seeds AS (SELECT 5 AS kk, 0 AS r, cluster_id, term, weight FROM {init}),
""")


def _merged_corpus() -> str:
    from lexicluster.plans.review_sql import REVIEW_UPSERT_MERGE

    return f"SELECT review_id AS doc_id, text FROM ({REVIEW_UPSERT_MERGE})"


_PREVIOUS_CENTROIDS = ("(" + _REVIEWS_TFIDF_20 +
                       " SELECT cluster_id, term, weight FROM final_centroids)")

RECLUSTER_AFTER_MERGE_FLAT = (
    "WITH RECURSIVE " + _FEATURES_FROM.format(source=_merged_corpus())
    + _LLOYD_FROM_INIT.format(features="tfidf_ln", iterations=20, init=_PREVIOUS_CENTROIDS)
    + r"""
SELECT 'TF-IDF' AS algorithm, (SELECT sum(error) FROM stats) AS wsse,
       cluster_id, size, error, terms
FROM report
""")

FLAT_REPORTS["recluster_after_merge"] = RECLUSTER_AFTER_MERGE_FLAT


CLUSTER_CATEGORY_PROFILE = (_REVIEWS_TFIDF_20 + r""",
latest AS (
  SELECT DISTINCT review_id, business_id FROM reviews
  QUALIFY date = max(date) OVER (PARTITION BY review_id)),
members AS (SELECT f.cluster_id, l.business_id FROM final f JOIN latest l ON l.review_id = f.doc_id),
member_sizes AS (SELECT cluster_id, count(*) AS size FROM members GROUP BY cluster_id),
business_categories AS (
  SELECT DISTINCT business_id, trim(c) AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c
        FROM businesses WHERE categories IS NOT NULL)
  WHERE trim(c) <> ''),
category_counts AS (
  SELECT m.cluster_id, b.category, count(*) AS reviews
  FROM members m JOIN business_categories b USING (business_id) GROUP BY ALL),
category_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY reviews DESC, category) AS rank
  FROM category_counts QUALIFY rank <= 5)
SELECT r.cluster_id::INTEGER AS cluster_id, r.rank::INTEGER AS rank, r.category,
       r.reviews::BIGINT AS reviews, r.reviews / s.size AS share
FROM category_ranks r JOIN member_sizes s USING (cluster_id)
""")

BY_QUERY["cluster_category_profile"] = CLUSTER_CATEGORY_PROFILE
