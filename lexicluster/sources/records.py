"""Raw review records, the businesses and reviewers they refer to, and the change feed.

Every reader applies a fixed schema, so no inference pass runs over the data
and a file with drifting types fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicluster.session import materialize

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampType()),
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
])

REVIEWER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("member_since", T.TimestampType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("elite", T.ArrayType(T.IntegerType())),
])

UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported record format: {fmt!r}")


def read_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw review records (Parquet or JSON lines) with the fixed review schema."""
    return _read(spark, path, REVIEW_SCHEMA, fmt)


def read_businesses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, BUSINESS_SCHEMA, fmt)


def read_reviewers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, REVIEWER_SCHEMA, fmt)


def read_updates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The review change feed as a bounded table."""
    return _read(spark, path, UPDATE_SCHEMA, fmt)


def import_reviews(spark: SparkSession, export_path: str, table_path: str, damaged_path: str) -> DataFrame:
    """Import review records from JSON lines into a Parquet table and return it.

    A line that is not a JSON object of the review columns, or whose date cannot
    be read, is damaged: it goes unchanged to the table (line) at ``damaged_path``.
    Missing fields are null, a date without a time zone is UTC, and blank lines are
    no records.
    """
    fields = [field if field.name != "date" else T.StructField("date", T.StringType()) for field in REVIEW_SCHEMA]
    lines = (spark.read.schema(T.StructType([*fields, T.StructField("_damaged", T.StringType()), ]))
             .json(export_path, mode="PERMISSIVE", columnNameOfCorruptRecord="_damaged", lineSep="\n"))
    zoned = F.when(F.col("date").rlike(r"(Z|[+-]\d{2}:?\d{2})$"), F.col("date")).otherwise(F.concat("date", F.lit("Z")))
    read = materialize(lines.withColumn("moment", zoned.try_cast("timestamp")), "review-lines")
    bad_date = F.col("date").isNotNull() & F.col("moment").isNull()
    damaged = F.col("_damaged").isNotNull() | bad_date
    line = F.coalesce("_damaged", F.to_json(F.struct(*[f.name for f in REVIEW_SCHEMA])))
    read.where(damaged).select(line.alias("line")).write.parquet(damaged_path)
    good = read.where(~damaged).withColumn("date", F.col("moment")).select(*[f.name for f in REVIEW_SCHEMA])
    good.write.parquet(table_path)
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path)
