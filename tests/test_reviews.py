"""Review records, the change-feed merge (batch and stream) and corpus checks.

All ids, names and texts below are made up for the tests.
"""

import datetime as dt
import os

import pytest

from lexicluster.operators import reviews as rv
from lexicluster.operators.prepare import filter_min_words, kept_corpus, tokenize_docs
from lexicluster.sources.records import REVIEW_SCHEMA, UPDATE_SCHEMA
from lexicluster.sources.table import VersionedTable
from lexicluster.streaming import feed as fs


def ts(day, hour=0):
    return dt.datetime(2018, 10, day, hour)


LONG = " ".join(["word"] * 60)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def _updates(spark, rows):
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


BASE = [
    ("r1", "u1", "b1", 4, 0, 0, 0, "old text", dt.datetime(2017, 1, 1)),
    ("r1", "u1", "b1", 5, 0, 0, 0, "new text", dt.datetime(2017, 6, 1)),
    ("r1", "u1", "b1", 5, 0, 0, 0, "new text", dt.datetime(2017, 6, 1)),
    ("r2", "u2", "b2", 3, 1, 0, 0, "keep me", dt.datetime(2016, 1, 1)),
    ("r3", "u3", "b3", 2, 0, 0, 0, "delete me", dt.datetime(2015, 1, 1)),
]

FEED = [
    # update_id, review_id, op, user, business, stars, text, event_at, arrived_at
    (1, "r1", "upsert", "u1", "b1", 1, "late loser", ts(1), ts(9)),
    (2, "r1", "upsert", "u1", "b1", 2, "winner", ts(3), ts(2)),
    (2, "r1", "upsert", "u1", "b1", 2, "winner", ts(3), ts(2)),
    (3, "r3", "delete", None, None, None, None, ts(2), ts(2)),
    (4, "r3", "upsert", "u3", "b3", 4, "older than the delete", ts(1), ts(5)),
    (5, "r9", "delete", None, None, None, None, ts(2), ts(2)),
    (6, "r5", "upsert", "u5", "b5", None, "brand new", ts(4), ts(4)),
    (7, "r6", "upsert", "u6", "b6", 3, "tie low id", ts(5), ts(5)),
    (8, "r6", "upsert", "u6", "b6", 4, "tie high id", ts(5), ts(6)),
]

EXPECTED = {
    "r1": ("u1", "b1", 2, "winner", ts(3), "feed"),
    "r2": ("u2", "b2", 3, "keep me", dt.datetime(2016, 1, 1), "base"),
    "r5": ("u5", "b5", None, "brand new", ts(4), "feed"),
    "r6": ("u6", "b6", 4, "tie high id", ts(5), "feed"),
}


def _as_dict(df):
    return {r.review_id: tuple(r)[1:] for r in df.collect()}


def test_latest_versions(spark):
    got = {r.review_id: r.text for r in rv.latest_versions(_reviews(spark, BASE)).collect()}
    assert got == {"r1": "new text", "r2": "keep me", "r3": "delete me"}


@pytest.mark.parametrize("max_keys", [0, 10])
def test_latest_versions_in_place(spark, max_keys):
    rows = [("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only"), (None, 1, "x"), (None, 3, "y"), ("c", None, "undated"), ("d", 5, None), ("d", 5, None)]
    table = spark.createDataFrame(rows, "review_id string, date int, text string")
    found = rv.latest_in_place(table, ("review_id", "text"), max_keys)
    expected = rv.latest_versions(table, ("review_id", "text"))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_merge_changes(spark):
    current = rv.latest_versions(_reviews(spark, BASE))
    merged = rv.merge_changes(current, _updates(spark, FEED))
    assert _as_dict(merged) == EXPECTED


def test_merge_is_idempotent_and_order_free(spark):
    tracked = rv.start_tracking(rv.latest_versions(_reviews(spark, BASE)))
    feed = _updates(spark, FEED)
    once = rv.apply_changes(tracked, feed)
    twice = rv.apply_changes(once, feed)
    assert _as_dict(rv.current_rows(twice)) == EXPECTED
    # Applied one change at a time, newest first.
    step = tracked
    for row in sorted(FEED, key=lambda r: r[7], reverse=True):
        step = rv.apply_changes(step, _updates(spark, [row]))
    assert _as_dict(rv.current_rows(step)) == EXPECTED


@pytest.mark.parametrize("key", [None, "review_id"])
def test_stream_merge_with_restart(spark, tmp_path, key):
    feed_dir = tmp_path / "feed"
    # Three files, one micro-batch each, in arrival order.
    for i, chunk in enumerate([FEED[:3], FEED[3:6], FEED[6:]]):
        _updates(spark, chunk).coalesce(1).write.parquet(str(feed_dir / f"part{i}"))
    table = VersionedTable(spark, str(tmp_path / "table"), key)
    table.commit(rv.start_tracking(rv.latest_versions(_reviews(spark, BASE))), version=0)
    checkpoint = str(tmp_path / "checkpoint")
    stream = fs.read_feed(spark, str(feed_dir / "*"), files_per_batch=1)
    fs.merge_feed_stream(spark, stream, table, checkpoint)
    assert table.latest_version() == 3
    assert _as_dict(rv.current_rows(table.read())) == EXPECTED
    # A restart with nothing new changes nothing.
    fs.merge_feed_stream(spark, fs.read_feed(spark, str(feed_dir / "*"), files_per_batch=1),
                         table, checkpoint)
    assert table.latest_version() == 3
    assert _as_dict(rv.current_rows(table.read())) == EXPECTED
    # A second feed with progress of its own adds to the same table.
    _updates(spark, [(9, "r7", "upsert", "u7", "b7", 1, "second feed", ts(6), ts(6))]).write.parquet(str(tmp_path / "more"))
    fs.merge_feed_stream(spark, fs.read_feed(spark, str(tmp_path / "more")), table, str(tmp_path / "checkpoint2"))
    assert _as_dict(rv.current_rows(table.read())) == {**EXPECTED, "r7": ("u7", "b7", 1, "second feed", ts(6), "feed")}


def test_validation_reasons(spark):
    rows = BASE + [
        ("r7", "u9", "bX", 7, 0, 0, 0, "   \t ", dt.datetime(1970, 1, 1)),
        ("r8", "u1", "b1", None, 0, 0, 0, None, dt.datetime(2032, 1, 1)),
    ]
    businesses = spark.createDataFrame([("b1",), ("b2",), ("b3",)], "business_id string")
    reviewers = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "user_id string")
    checked = rv.check_reviews(_reviews(spark, rows), businesses, reviewers)
    got = sorted((r.review_id, r.reason, r.rows) for r in rv.quarantined(checked).collect())
    assert got == sorted([
        ("r1", "repeat", 1),
        ("r7", "null_text", 1), ("r7", "bad_stars", 1), ("r7", "bad_date", 1),
        ("r7", "unknown_business", 1), ("r7", "unknown_user", 1),
        ("r8", "null_text", 1), ("r8", "bad_stars", 1), ("r8", "bad_date", 1),
    ])
    # The other records pass unchanged, one copy of r1's repeated version among them.
    assert sorted(tuple(r) for r in rv.passed(checked).collect()) == sorted(set(BASE))


def test_prepared_corpus(spark):
    rows = [("a", "u", "b", 5, 0, 0, 0, "Didn't STOP.now " + LONG, dt.datetime(2017, 1, 1)),
            ("b", "u", "b", 5, 0, 0, 0, " ".join(["w"] * 50), dt.datetime(2017, 1, 1)),
            ("c", "u", "b", 5, 0, 0, 0, None, dt.datetime(2017, 1, 1))]
    got = {r.review_id: r.value for r in rv.prepared_corpus(_reviews(spark, rows)).collect()}
    assert got == {"a": "didnt stopnow " + LONG}


def test_batches_are_cleaned_like_single_texts(spark):
    # Made-up texts: white space at both ends, characters that vanish, letters beyond ASCII.
    texts = [None, "", " \t\n", "...", "Didn't  it?", " \u03a3\u0391\u03a3 \u0130x ", "a\x00b\x0bc\rd\u00a0e", "- a - b -", "\U0001f355 \U00010400 \u00bd_ \u00c9\u0301",
             "x " * 300_000, "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for more_than in (-1, 0, 2):
        expected = filter_min_words(tokenize_docs(docs), more_than).orderBy("doc_id").collect()
        assert kept_corpus(docs, more_than, partitioned=False).orderBy("doc_id").collect() == expected
    corpus = rv.prepared_corpus(docs.selectExpr("string(doc_id) AS review_id", "text", "timestamp'2018-01-01' AS date"))
    assert "regexp_replace" not in corpus._jdf.queryExecution().toString()


def test_corpus_line_checks(spark):
    lines = spark.createDataFrame(
        [(0, LONG), (1, ""), (2, "short line"), (3, "Unclean " + LONG + "."),
         (4, " " + LONG), (5, LONG)], "line_no long, value string")
    got = sorted((r.line_no, r.reason, r.first_line_no)
                 for r in rv.corpus_line_checks(lines).collect())
    assert got == [(1, "empty", None), (2, "short", None), (3, "not_clean", None),
                   (4, "spacing", None), (5, "repeat", 0)]


def test_stream_term_df_daily_matches_batch(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    for i, chunk in enumerate([FEED[:4], FEED[4:]]):
        _updates(spark, chunk).coalesce(1).write.parquet(str(feed_dir / f"part{i}"))
    table = VersionedTable(spark, str(tmp_path / "df"))
    fs.daily_term_df_stream(spark, fs.read_feed(spark, str(feed_dir / "*"), files_per_batch=1),
                            table, str(tmp_path / "ckpt"))
    got = {(r.day, r.term): r.reviews for r in table.read().collect()}
    upserts = {r[0]: r for r in FEED if r[2] == "upsert" and r[6] is not None}
    expected = {}
    for uid, r in upserts.items():
        for term in set(r[6].lower().split()):
            expected.setdefault((r[7].date(), term), set()).add(r[1])
    assert got == {k: len(v) for k, v in expected.items()}


def test_stream_assign_uses_batch_rules(spark, tmp_path):
    from lexicluster.operators import kmeans as km

    centroids = spark.createDataFrame([(0, "word", 1.0), (1, "other", 2.0)], km.CENTROID_SCHEMA)
    idf = spark.createDataFrame([("word", 1, 0.5), ("other", 1, 2.0)],
                                "term string, df long, idf double")
    feed = [(1, "x", "upsert", "u", "b", 5, LONG, ts(1), ts(1)),
            (2, "y", "upsert", "u", "b", 5, "other " * 60, ts(1), ts(1)),
            (3, "z", "upsert", "u", "b", 5, "too short", ts(1), ts(1)),
            (4, "x", "delete", None, None, None, None, ts(2), ts(2))]
    feed_dir = tmp_path / "feed"
    _updates(spark, feed).coalesce(1).write.parquet(str(feed_dir / "part0"))
    out = str(tmp_path / "out")
    fs.assign_feed_stream(spark, fs.read_feed(spark, str(feed_dir / "*")), idf, centroids, out,
                          str(tmp_path / "ckpt"))
    got = {r.update_id: (r.cluster_id, r.sq_dist) for r in spark.read.parquet(out).collect()}
    # "word" x60: tf 1, weight 0.5; to c0: 0.25, to c1: 0.25 + 4 -> cluster 0.
    assert got[1] == (0, pytest.approx(0.25))
    assert got[2] == (1, pytest.approx(0.0))
    assert set(got) == {1, 2}


def test_versioned_table_ignores_unfinished_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(spark.range(3))
    os.makedirs(table.version_path(1))
    assert table.latest_version() == 0
    assert table.read().count() == 3


def test_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    def replace(rows, changes):
        return rows.join(changes.select("id"), "id", "left_anti").unionByName(changes)

    def numbers(**values):
        return spark.createDataFrame([*values.items()], "id string, n int")

    start = {f"k{i}": i for i in range(100)}
    table = VersionedTable(spark, str(tmp_path / "t"), "id", buckets=8)
    table.commit(numbers(**start))
    before = table.bucket_paths()
    # Opened with another number of buckets, a table keeps its own.
    table = VersionedTable(spark, str(tmp_path / "t"), "id", buckets=5)
    table.merge(numbers(k7=-7), replace)
    after = table.bucket_paths()
    assert len(before) == 8 and before.keys() == after.keys()
    assert sum(before[b] != after[b] for b in before) == 1
    assert dict(map(tuple, table.read().collect())) == {**start, "k7": -7}
    assert dict(map(tuple, table.read(0).collect())) == start
    # A merge stopped before its end does not count, and no changes change nothing.
    os.makedirs(table.version_path(2) + "-merge/bucket=0-of-8")
    assert table.bucket_paths() == after
    table.merge(numbers(), replace)
    assert table.bucket_paths() == after
    # A whole version replaces all buckets, also those it has no rows for.
    table.commit(numbers(only=1))
    assert [tuple(r) for r in table.read().collect()] == [("only", 1)]


def test_keyed_table_can_start_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "id")
    none = spark.createDataFrame([], "id string, n int")
    table.commit(none)
    assert table.read().schema == none.schema and table.read().count() == 0
    table.merge(spark.createDataFrame([(None, 1), ("a", 2)], none.schema), lambda rows, changes: rows.unionByName(changes))
    assert {tuple(r) for r in table.read().collect()} == {(None, 1), ("a", 2)}


def test_text_corpus_ordinals_ignore_splits(spark, tmp_path):
    from lexicluster.sources.corpus import read_text_corpus

    folder = tmp_path / "corpus"
    folder.mkdir()
    lines = [f"line {i} " + "x" * (i % 17) for i in range(3000)]
    (folder / "a.txt").write_text("\n".join(lines[:2000]) + "\n")
    (folder / "b.txt").write_text("\n".join(lines[2000:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.doc_id: r.text for r in read_text_corpus(spark, str(folder)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == dict(enumerate(lines))
