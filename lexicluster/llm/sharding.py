"""Two-pass external shuffle into shards of equal row counts.

The first pass scatters the records with a seeded hash into buckets that fit
in a task's memory; each bucket is put into a random order by a Fisher-Yates
shuffle and written.  Read bucket after bucket, the written rows are one random
order of all records, and the second pass cuts it into shards whose row counts
differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicluster.session import materialize

SEED = 20181031
BUCKET_BYTES = 16 << 20
# Up to this many buckets, their starts (24 bytes each) go to every task; beyond, they are joined by a shuffle.
BROADCAST_BUCKETS = 200_000
RECORD_BYTES = 16   # what a record takes besides its text


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A random order of n rows: each place from the last swaps with one at or before it."""
    order = np.arange(n)
    swaps = rng.integers(0, np.arange(n, 0, -1)) if n else order
    for last, other in zip(range(n - 1, 0, -1), swaps.tolist(), strict=False):
        order[last], order[other] = order[other], order[last]
    return order


def shuffled_buckets(docs: DataFrame, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Pass one: write ``docs`` as buckets in random order and return them read back.

    Returns ``doc`` (a struct of all columns), ``bucket`` and ``place`` (from 0
    in each bucket).  A record's bucket comes from its number in the scan, not
    from its content, so repeated rows and null keys spread as all others do.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(RECORD_BYTES))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    scattered = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                             F.monotonically_increasing_id().alias("row"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets)).cast("int")))

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(np.argsort(bucket["row"].to_numpy()))
        order = fisher_yates(len(bucket), np.random.default_rng([seed, bucket["bucket"][0].as_py()]))
        places = pa.array(np.arange(len(bucket), dtype=np.int32))
        return bucket.select(["doc", "bucket"]).take(order).append_column("place", places)

    schema = T.StructType([scattered.schema["doc"], T.StructField("bucket", T.IntegerType()),
                           T.StructField("place", T.IntegerType())])
    return materialize(scattered.groupBy("bucket").applyInArrow(shuffle, schema), "shuffled-buckets")


def shard(docs: DataFrame, shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Put every record into one of ``shards`` shards, in random order.

    Returns ``doc`` (a struct of all columns), ``shard`` and ``slot``, the
    record's place in its shard, from 0 without gaps.  Row counts of any two
    shards differ by at most one; with fewer records than shards some shards
    stay empty.  ``docs`` needs a ``text`` column, which may hold nulls.
    """
    written = shuffled_buckets(docs, seed, bucket_bytes)
    counts = materialize(written.groupBy("bucket").agg(F.count("*").alias("n")), "bucket-counts")
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket of some megabytes: 100 TB make about ten million short rows.
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"),
                           F.sum("n").over(Window.partitionBy()).alias("total"))
    if counts.count() <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    number = F.col("start") + F.col("place")
    return (written.join(starts, "bucket")
            .withColumn("shard", F.expr(f"((start + place + 1) * {shards} - 1) div total").cast("int"))
            .withColumn("slot", number - F.expr(f"(shard * total) div {shards}"))
            .select("doc", "shard", "slot"))
