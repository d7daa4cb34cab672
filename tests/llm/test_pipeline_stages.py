"""Every stage of the corpus pipeline on small made-up tables, odd rows included."""

from collections import Counter

import pytest

import corpus_pipeline

TEXT = "the harbour master counts every boat that leaves before the morning fog has lifted from the quay"
QUESTION = "Which river crosses the old market town of Velbury before it meets the northern canal? Answer: the Arrin"
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, shard string, row int"
# Made up: repeated rows, one doc_id with two texts, rows without doc_id, an insult that the labels call toxic.
ROWS = [(i, text, "en", source, 0, 7, "mine", i) for i, text, source in [
    (1, TEXT, "web"), (1, TEXT, "web"), (1, "quite another text under the same number", "web"), (2, TEXT + " today", "wiki"),
    (None, "no number here", None), (None, None, "web"), (3, "", "web"), (3, None, "web"), (4, f"Look: {QUESTION}", "wiki"),
    *[(10 + i, f"you are a zork number {i} of {i * i} and more", "web") for i in range(30)],
    *[(50 + i, f"a calm note number {i} of {i * i} and more", "web") for i in range(60)]]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(10 + i, 0, 1) for i in range(30)] + [(50 + i, 1, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run(spark, tables, stage, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    return dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)


def texts(rows):
    return Counter((r.doc_id, r.text) for r in rows)


def test_toxic_rows_go(spark, tables):
    kept = run(spark, tables, "toxicity")
    assert kept.columns == [f.split(" ")[0].strip("`") for f in COLUMNS.split(", ")]
    assert texts(kept.collect()) == Counter((r[0], r[1]) for r in ROWS if "zork" not in (r[1] or ""))


def test_one_row_of_each_group_stays(spark, tables):
    docs = spark.createDataFrame(ROWS[:9], COLUMNS)
    kept = run(spark, tables, "near-duplicates", docs)
    assert kept.columns == docs.columns
    found = texts(kept.collect())
    assert sum(n for (_, text), n in found.items() if text and text.startswith(TEXT)) == 1
    assert found - Counter({(1, TEXT): 1, (2, TEXT + " today"): 1}) == Counter((r[0], r[1]) for r in (*ROWS[2:3], *ROWS[4:9]))


def test_leaks_go(spark, tables):
    docs = spark.createDataFrame(ROWS[:9], COLUMNS)
    kept = run(spark, tables, "benchmark decontamination", docs)
    assert kept.columns == docs.columns
    assert texts(kept.collect()) == Counter((r[0], r[1]) for r in ROWS[:8])


def test_mix_and_shards_keep_all_columns(spark, tables):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    assert run(spark, tables, "source mixing").columns == docs.columns
    placed = run(spark, tables, "sharding", docs)
    assert placed.columns == [*docs.columns, "shard_", "slot"]
    rows = placed.collect()
    assert texts(rows) == Counter((r[0], r[1]) for r in ROWS) and {r.shard for r in rows} == {"mine"}


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, tables, stage):
    assert run(spark, tables, stage, spark.createDataFrame([], COLUMNS)).count() == 0
