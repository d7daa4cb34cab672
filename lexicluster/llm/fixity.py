"""Fixity audit of web archive replicas with Merkle trees over offset ranges.

Every record's digest is a leaf.  A node of the lowest level covers the records
that start in one range of offsets of an archive file, a node above covers
``FAN_OUT`` neighbouring ranges, and one node at the top covers the file.  Two
replicas are compared at the top; only below nodes that differ are the next
nodes compared, down to the records that are damaged, missing or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicluster.session import materialize

RANGE_BYTES, FAN_OUT, LEVELS = 1 << 18, 16, 5
FILES_OF = 1 << 10   # pages per archive file, about


def archive_records(pages: DataFrame, pages_per_file: int = FILES_OF) -> DataFrame:
    """(file, offset, record): pages as WARC resource records, laid out in archive files.

    A null url or page body is written as an empty one.
    """
    body = F.coalesce("html", F.lit(""))
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    files = pages.count() // pages_per_file + 1
    order = F.xxhash64("page_id", "url", "html")
    before = Window.partitionBy("file").orderBy("place", "record").rowsBetween(Window.unboundedPreceding, -1)
    records = pages.select(F.concat(header, body, F.lit("\r\n\r\n")).alias("record"), order.alias("place"),
                           F.pmod(order, F.lit(files)).cast("int").alias("file"))
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return records.withColumn("offset", offset).select("file", "offset", "record")


def leaves(records: DataFrame) -> DataFrame:
    """(file, offset, digest) of each record (file, offset, record); a null record counts as empty.

    Records at the same offset of a file are one leaf.
    """
    digest = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    return (records.select("file", "offset", digest.alias("digest")).groupBy("file", "offset")
            .agg(F.array_join(F.array_sort(F.collect_list("digest")), "").alias("digest")))


def _levels(digests: DataFrame) -> list[DataFrame]:
    """Nodes (file, node, digest) of each level, the lowest first; the last has one node a file."""
    nodes, width, below = [], RANGE_BYTES, digests.withColumnRenamed("offset", "node")
    for level in range(LEVELS + 1):
        number = F.expr(f"node div {width}") if level < LEVELS else F.lit(0).cast("long")
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        below = (below.withColumn("parent", number).groupBy("file", "parent")
                 .agg(F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["digest"])), "\n"), 256)
                      .alias("digest")).withColumnRenamed("parent", "node"))
        nodes.append(below)
        width = FAN_OUT
    return nodes


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """(file, offset, fault) of every record that differs between two replicas.

    Both have rows ``file, offset, record``.  ``fault`` is "damaged" where both
    have a record, else "missing" (in the second) or "added".  Null files are
    one file.
    """
    def keyed(records: DataFrame, name: str) -> DataFrame:
        known = records.where("offset is not null").withColumn("file", F.coalesce(F.col("file").cast("string"), F.lit("")))
        return materialize(leaves(known), name)

    one, two = keyed(first, "first-leaves"), keyed(second, "second-leaves")
    levels = [*zip(_levels(one), _levels(two), strict=True)][::-1]
    levels.append((one.withColumnRenamed("offset", "node"), two.withColumnRenamed("offset", "node")))
    # Where each level's nodes hang in the level above it.
    parents = [None, F.lit(0).cast("long"), *[F.expr(f"node div {FAN_OUT}")] * (LEVELS - 1),
               F.expr(f"node div {RANGE_BYTES}")]
    differing = None
    for (a, b), parent in zip(levels, parents, strict=True):
        if differing is not None:
            suspects = differing.select("file", F.col("node").alias("parent"))
            a, b = (x.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi") for x in (a, b))
        differing = materialize(
            a.select("file", "node", F.col("digest").alias("one"))
            .join(b.select("file", "node", F.col("digest").alias("two")), ["file", "node"], "full")
            .where(~F.col("one").eqNullSafe(F.col("two"))), "differing-nodes")
    fault = F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "added").otherwise("damaged")
    return differing.select("file", F.col("node").alias("offset"), fault.alias("fault"))
