import os

import pytest
from pyspark.sql import functions as F

from lexicluster.functions import text
from lexicluster.plans import library_models, stream_queries
from lexicluster.session import input_fingerprint


def test_lower_case_keeps_one_character_for_one(spark):
    row = spark.createDataFrame([("ΟΔΟΣ İ",)], "t string").select(text.lowercase("t").alias("t")).first()
    assert row.t == "οδοσ i"


def test_line_break_after_spaces_is_no_end_of_line(spark):
    row = spark.createDataFrame([("a  \n",)], "t string").select(text.tokenize_keep_empty("t").alias("t")).first()
    assert row.t == ["a", "", "\n"]


def test_more_clusters_than_documents_are_rejected(spark):
    tokens = spark.createDataFrame([(1, ["a"])], "doc_id long, tokens array<string>")
    for mode in "KB":
        with pytest.raises(ValueError):
            library_models.library_report(tokens, mode, 2, 1)


def test_fingerprint_follows_the_data(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    before = input_fingerprint(spark, path)
    assert before == input_fingerprint(spark, path)
    spark.range(4).write.mode("overwrite").parquet(path)
    assert before != input_fingerprint(spark, path)


def test_feed_in_a_folder_of_files_is_read(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("reviews", "review_updates"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    one, many = (stream_queries.review_feed_stream_merge(spark, d) for d in (tables, str(tmp_path)))
    assert one.count() == many.count() and one.select(F.sum(F.xxhash64("review_id") % 1000)).first() == many.select(
        F.sum(F.xxhash64("review_id") % 1000)).first()
