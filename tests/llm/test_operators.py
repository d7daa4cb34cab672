"""Each operator against a brute-force version on small made-up rows, odd ones included."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicluster.llm import (decontamination, fixity, graph, language_model, mixing, near_duplicates, neighbours, preferences,
                             repeats, sharding, toxicity)

COMMON = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old crooked tree"
LONG = " ".join(f"word{i * 7919 % 1000}" for i in range(3000))
# Made-up documents: copies, near copies, null and empty texts, a very long one, a repeated row.
ROWS = [
    (1, COMMON, "a"), (2, COMMON, "a"), (3, COMMON + " again", "b"), (4, None, None), (5, "", "b"), (6, "one", "a"),
    (7, "one", None), (8, LONG, "a"), (9, LONG + " end", "c"), (10, "Prefix text. " + COMMON + " and a tail", "c"),
    (11, "\t \n", "a"), (11, "\t \n", "a"), (12, "été à la plage " * 9, "b"), (13, "x" * 200, "a"), (14, "x" * 90, "b"),
]
SCHEMA = "doc_id long, text string, source string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets(docs, empty):
    plan = mixing.mix_plan(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    assert len(plan) == len(ROWS)
    total = sum(len(words(text)) for _, text, _ in ROWS)
    taken, targets = Counter(), {}
    for row in plan:
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert row.taken <= 3 * row["size"]
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert taken[source] == round(target)
    assert mixing.mix_plan(empty).count() == 0
    assert mixing.mix_documents(docs.withColumn("size", F.lit(1))).columns == ["doc_id", "text", "source", "size"]


def test_shards_are_even_and_whole(docs, empty):
    rows = sharding.shard(docs.withColumn("row", F.lit(1)), 4).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in rows) == Counter((i, t) for i, t, _ in ROWS)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert sharding.shard(empty, 4).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    sets = {}
    for i, text, _ in ROWS:
        w = words(text)
        sets[i] = {tuple(w[k:k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    for row in near_duplicates.near_duplicates(docs, n=2).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
        assert row.kept == (row.doc_id == row.component_id)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeats_match_every_string(docs, empty):
    seen, expected = {}, Counter()
    for i, text in sorted((i, (t or "").encode()) for i, t, _ in ROWS):
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if seen.setdefault(text[k:k + 50], i) < i:
                gone[k:k + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected[i, len(text), sum(gone), runs, bytes(c for c, g in zip(text, gone) if not g)] += 1
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert found == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_previous_factors_match_all_pairs():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 64, 257):
        rank, owner = np.sort(rng.integers(0, n // 3 + 1, n)), rng.integers(0, 9, n)
        smaller = [max((j for j in range(i) if owner[j] < owner[i]), default=-1) for i in range(n)]
        assert repeats.previous_smaller(owner).tolist() == smaller
        expected = [any(rank[j] == rank[i] and owner[j] < owner[i] for j in range(n)) for i in range(n)]
        assert repeats.has_previous_factor(rank, owner).tolist() == expected


def test_language_model_base_scores_and_better_scores(docs, empty):
    counts = Counter(w for i, t, _ in ROWS if i != 3 for w in [*words(t), None])
    total, types = sum(counts.values()), len(counts)
    texts = {i: [*words(t), None] for i, t, _ in ROWS}
    scored = language_model.score_texts(docs, F.col("doc_id") != 3).collect()
    assert len(scored) == len(ROWS)
    for row in scored:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in texts[row.doc_id])
        assert row.base_score == pytest.approx(base)
        assert (row.n_tokens, row.train_tokens) == (len(texts[row.doc_id]), total)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_language_model_counts_pairs_after_rare_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_BYTES", 50_000)
    texts = [" ".join(f"w{(i * i + j * j * 31) % 6007}" for j in range(900)) for i in range(30)] + ["rare pair", "rare end", "new rare pair"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = [[None, *words(t), None] for t in texts[:-1]]
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    singles, after = Counter(w for t in learned for w in t[1:]), {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n
    total, of = sum(singles.values()), Counter(pairs.values())
    base = lambda w: (singles[w] + 0.1) / (total + 0.1 * (len(singles) + 1))
    factor = language_model._discounts([of[r] for r in range(7)])

    def probability(a, b):
        seen = after.get(a, {})
        kept = {w: n * factor[min(n, 6)] / (sum(seen.values()) + 1) for w, n in seen.items()}
        return kept[b] if b in kept else (1 - sum(kept.values())) / (1 - sum(map(base, seen))) * base(b)

    scored = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < len(texts) - 1).collect()}
    assert len(scored) == len(texts)
    for i in (0, 17, 30, 31, 32):
        text = [None, *words(texts[i]), None]
        assert scored[i].score == pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip(text, text[1:])))


def test_leaks_are_found(spark, empty):
    items = spark.createDataFrame([(1, COMMON + ". Where do the owls sit? In a tree."), (2, None), (3, "")], "item_id long, text string")
    index = decontamination.item_index(items)
    texts = spark.createDataFrame([(1, LONG + " " + COMMON.upper() + ". where do the owls sit? in a tree. " + LONG), (2, LONG),
                                   (3, None), (4, "the dog and the fox")], "doc_id long, text string")
    found = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(texts, index).collect()}
    assert found == {1: [1], 2: [], 3: [], 4: []}
    assert decontamination.find_leaks(empty, decontamination.item_index(items.where("false"))).count() == 0


def test_neighbours_of_a_small_table_are_exact(spark):
    vectors = [(i, [math.sin(i), math.cos(i), i % 3 - 1.0]) for i in range(60)] + [(60, None), (61, [0.0] * 3), (62, [1.0, None, 2.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 5).collect()
    full = {r.vec_id: r.embedding for r in table.where("vec_id < 60").collect()}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    for query in (0, 20, 40):
        best = sorted((-cosine(full[query], v), i) for i, v in full.items() if i != query)[:5]
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.score for r in rows] == pytest.approx([-s for s, _ in best])
    assert len(found) == 15


def test_neighbours_are_found_beside_many_copies_of_one_vector(spark):
    x = np.random.default_rng(1).normal(size=(8000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    # A third of the rows hold the vector with the tenth lowest hash.
    copied = table.orderBy(F.xxhash64("embedding")).limit(10).collect()[-1].vec_id
    x[np.arange(8000) % 3 == 1] = x[copied].copy()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest(table, table.where("vec_id % 60 = 0"), 5).collect()
    x /= np.sqrt((x * x).sum(1))[:, None]
    hits = 0
    for query in range(0, 8000, 60):
        cosine = np.delete(x @ x[query], query)
        hits += sum(r.score >= np.sort(cosine)[-5] - 1e-9 for r in found if r.query_id == query)
    assert hits >= 0.95 * len(found)


def test_disguised_words_are_restored():
    # Made-up training texts; "blorp" and "snarfle" stand in for insults.
    sample = [(f"a calm note about {w} and rain number{i}", 0) for i in range(60) for w in ("tea", "trains")]
    sample += [(f"you {w} of note number{i}", 1) for i in range(30) for w in ("blorp", "snarfle")]
    model = toxicity.fit(sample)
    for text in ("you blorp", "you bl0rp", "you b.l.o.r.p", "you b l o r p", "you blooorp", "$narfle"):
        assert model.score(text) >= toxicity.THRESHOLD, text
    for text in ("a calm note about tea", "", None):
        assert model.score(text) < toxicity.THRESHOLD
    assert toxicity.fit([]).score("anything") <= 1


def test_insults_are_found_anywhere_in_spelled_out_text():
    # Made-up training texts; "blorp" and "snarfle" stand in for insults.
    sample = [(f"a calm note about {w} and rain for you number{i}", 0) for i in range(60) for w in ("tea", "trains")]
    sample += [(f"you are a {w} of note number{i}", 1) for i in range(30) for w in ("blorp", "snarfle")]
    model = toxicity.fit(sample)
    spelled = " ".join("a calm note about tea and rain for you".replace(" ", ""))
    for text in ("you are a b l o r p", "y o u b l o r p", "y o u s n a r f l e", f"{spelled} b l o r p {spelled}",
                 f"{spelled} {spelled} s n a r f l e", "bl" + "o" * 90 + "rp"):
        assert model.score(text) >= toxicity.THRESHOLD, text
    for text in (spelled, f"{spelled} {spelled}", "a" * 90, "h" + "a" * 90):
        assert model.score(text) < toxicity.THRESHOLD, text


def test_rare_insults_are_markers_and_words_of_copies_are_not():
    # Made-up training texts; 50 invented words stand in for insults, each in 2 percent of the toxic texts.
    insults = [a + b + "zok" for a in ("bla", "fru", "gni", "kwo", "plu", "sne", "tri", "vro", "dwa", "shu") for b in ("mp", "rb", "lg", "nk", "st")]
    sample = [(f"you wrote a calm note about tea number{i}", 0) for i in range(3000)]
    sample += [(f"you wrote a {insults[i % 50]} note about tea number{i}", 1) for i in range(1500)]
    sample += [("you wrote about a pleasant harvest", 1)] * 100
    model = toxicity.fit(sample)
    assert all(model.score(f"a {word} note") >= toxicity.THRESHOLD for word in insults)
    assert model.score("a pleasant harvest") < toxicity.THRESHOLD


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (2, 0, None, None), (None, 0, "user", "lost")]
    schema = "conv_id long, turn long, role string, text string"
    good = spark.createDataFrame(turns, schema)
    bad = good.withColumn("text", F.when(F.col("role") == "assistant", "bad").otherwise(F.col("text")))
    (row,) = preferences.preference_examples(good, bad).collect()
    assert row.prompt == "<|user|>\nhi<|end|>\n"
    (span,) = row.chosen.learned
    assert row.chosen.text[span.start:span.end] == "good<|end|>"
    assert row.rejected.text == "<|assistant|>\nbad<|end|>\n"


def test_components_match_a_walk_through_the_graph(spark):
    """A third of all edges belong to one node."""
    rng = np.random.default_rng(4)
    edges = [(500, int(b)) for b in rng.integers(400, 700, 60)] + [tuple(map(int, e)) for e in rng.integers(0, 400, (120, 2))]
    edges += [(i, i + 1) for i in range(900, 920)] + edges[:5]
    component = {n: n for e in edges for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    found = dict(map(tuple, graph.components(spark.createDataFrame(edges, "a long, b long")).collect()))
    # A component's smallest node needs no row of its own.
    assert {n: found.get(n, n) for n in component} == component


def test_audit_of_odd_archives(spark):
    """Null and repeated records, null files and offsets, and replicas without any record."""
    schema = "file string, offset long, record string"
    rows = [("a", 0, None), ("a", 10, "x"), ("a", 10, "x"), (None, 5, "y"), ("a", None, "z")]
    one, none = spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)
    assert fixity.audit(one, one).count() == fixity.audit(none, none).count() == 0
    assert {tuple(r) for r in fixity.audit(one, none).collect()} == {("a", 0, "missing"), ("a", 10, "missing"), ("", 5, "missing")}
    once = spark.createDataFrame([("a", 0, ""), ("a", 10, "x"), ("", 5, "y")], schema)
    assert {tuple(r) for r in fixity.audit(one, once).collect()} == {("a", 10, "damaged")}


def test_audit_names_each_fault(spark):
    records = spark.createDataFrame([(i % 2, i * 300_000, f"record {i}") for i in range(40)], "file int, offset long, record string")
    # Deliberately damaged for the test: one record changed, one lost.
    other = records.where("offset <> 600000").withColumn("record", F.when(F.col("offset") == 900000, "rotten").otherwise(F.col("record")))
    assert {tuple(r) for r in fixity.audit(records, other).collect()} == {("0", 600000, "missing"), ("1", 900000, "damaged")}
    assert fixity.audit(records, records).count() == 0


# Made-up texts; "zorkle" and "blunfic" stand for insults.
TOXIC = [f"you are a {w} and everyone on floor {i} knows it" for i in range(60) for w in ("zorkle", "blunfic")]
CLEAN = [f"you are a {w} and everyone on floor {i} knows it" for i in range(120) for w in ("teacher", "zoo keeper", "(good) neighbour")]


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit([(t, 1) for t in TOXIC] + [(t, 0) for t in CLEAN])


@pytest.mark.parametrize("spelling", ["(zorkle)", "@zorkle", "zoorkle", "zorklle", "z  o  r  k  l  e", "z\to\tr\tk\tl\te",
                                      "z\no\nr\nk\nl\ne", "zor kle", "zor kle!", "z0rkl3", "z.o.r.k.l.e", "zzzorkle", "ZORKLE"])
def test_disguised_insults_score_like_plain_ones(toxicity_model, spelling):
    plain = toxicity_model.score("you are a zorkle")
    assert plain >= toxicity.THRESHOLD
    assert toxicity_model.score(f"you are a {spelling}") == pytest.approx(plain, abs=0.05)


@pytest.mark.parametrize("text", [None, "", " \n", "you are a teacher", "a good zoo keeper", "a  b  c\td", "((((", "zoo" + " " * 100_000 + "keeper"])
def test_clean_and_odd_texts_are_not_toxic(toxicity_model, text):
    assert toxicity_model.score(text) < toxicity.THRESHOLD


def test_toxicity_of_tables(spark, empty):
    texts = spark.createDataFrame([*enumerate(TOXIC + CLEAN), (None, "no id"), (10**6, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(TOXIC))) for i in range(len(TOXIC + CLEAN))], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(texts, labels, F.col("doc_id") % 5 > 0)
    assert sorted(sample) == sorted((t, int(i < len(TOXIC))) for i, t in enumerate(TOXIC + CLEAN) if i % 5)
    scored = toxicity.score_texts(texts, toxicity.fit(sample)).collect()
    assert len(scored) == texts.count()
    assert {r.doc_id for r in scored if r.score >= toxicity.THRESHOLD} == set(range(len(TOXIC)))
    nothing = toxicity.labelled_sample(empty, labels, F.lit(True))
    assert nothing == [] and toxicity.score_texts(empty, toxicity.fit(nothing)).count() == 0
