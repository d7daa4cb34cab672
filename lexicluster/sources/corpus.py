"""The corpus as documents: one document per line, identified by its line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a prepared corpus stored as a table: line number and the line.
CORPUS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Schema of a document table with free text.
DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared corpus table (line_no, value) as documents (doc_id, text).

    The text is kept byte for byte; only the two columns are read, so the scan
    prunes every other column.
    """
    lines = spark.read.schema(CORPUS_SCHEMA).parquet(path)
    return lines.select(F.col("line_no").alias("doc_id"), F.col("value").alias("text"))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Read any Parquet document table, keeping only its id and text columns."""
    return (spark.read.parquet(path)
            .select(F.col(id_col).cast("long").alias("doc_id"),
                    F.col(text_col).cast("string").alias("text")))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as one row per line (column ``value``)."""
    return spark.read.text(path)


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder as documents (doc_id, text), doc_id the line ordinal.

    Ordinals follow file name, then position in the file, whatever the split
    size: each file split is identified by its file and start offset, its
    lines are numbered within the task that reads it, and a split's first
    ordinal is the number of lines in all earlier splits.  Only one row per
    split (not per line) is counted on the driver side of that offset sum.
    """
    from lexicluster.session import materialize

    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("text")),
        "text-lines")
    splits = (lines.groupBy("file", "start")
              .agg(F.count("*").alias("rows"), F.min("pos").alias("first_pos")))
    order = Window.orderBy("file", "start")
    offsets = splits.select("file", "start", "first_pos",
                            (F.sum("rows").over(order) - F.col("rows")).alias("offset"))
    return (lines.join(F.broadcast(offsets), ["file", "start"])
            .select((F.col("offset") + F.col("pos") - F.col("first_pos")).alias("doc_id"), "text"))


def write_text_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as a UTF-8 text folder, one row per line."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
