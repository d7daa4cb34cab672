"""Mixing sources to target weights with a curriculum that changes over training.

Each source has a weight that runs in a straight line from a start to an end
value while training advances from 0 to 1.  The integral of that line sets the
source's share of the mix.  A source's documents stand in a seeded random
order and are read up to ``max_repeats`` times.  Setting the words read so far
against the words that the weights have asked for by then gives every copy its
training position, and the mix is sorted by that position.

No source is gathered in one task: the running word count is taken inside small
hash buckets of a source, on top of the totals of the buckets before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicluster.llm.words import WORD_PATTERN

# Start and end weight of each source, repeated over the sources in code-point order.
RAMPS = ((5.5, 4.5), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3
SEED = 20181031
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, ramps: Sequence[tuple[float, float]] = RAMPS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words each source gives to the mix, and its ``ramp``.

    ``sources`` has one row per source with ``source`` and ``source_size``.
    The total of all sizes is shared by integrated weight.  A source whose
    share is over ``max_repeats`` times its size is held there, and the excess
    is shared again by weight until no source is over its limit.

    The held sources are those with the smallest limit per weight, so one pass
    in that order finds them: a source is held when its limit per weight is at
    most what is left to share per weight that is left.  Weights go by the
    order of the names, so the table of sources, which are few, is one group.
    """
    ramp = F.element_at(
        F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in ramps]),
        ((F.col("place") - 1) % len(ramps) + 1).cast("int"))
    before = Window.orderBy("fill", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("ramp", ramp)
        .withColumn("weight", (F.col("ramp.start") + F.col("ramp.end")) / 2)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("held", F.col("fill") <= F.col("level"))
        .withColumn("shared", F.min_by("level", F.when(~F.col("held"), F.struct("fill", "place"))).over(everything))
        .withColumn("target", F.when(F.col("held"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")))
        .drop("place", "weight", "limit", "fill", "level", "held", "shared")
    )


def curriculum(docs: DataFrame, carry: Sequence[str], ramps: Sequence[tuple[float, float]] = RAMPS,
               max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Say how often, and when in training, each document is read.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    row of ``docs``: ``doc`` (a struct of the ``carry`` columns), ``size``,
    ``source_size``, ``target`` and ``copies``, an array with the training
    ``position`` (0 to 1) and the ``words`` read of each copy that the mix
    takes.  A source's last copy is read only until the target is met, so the
    words of each source add up to its target, rounded.

    A null source is a source of its own, a null or empty text has no words,
    and a document without words is read once, at the start.  Rows that are
    equal in all three columns may swap places.
    """
    mixed = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        mixed.alias("place"),
        F.pmod(mixed, F.lit(BUCKETS)).alias("bucket"))

    by_bucket = sized.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(
        by_bucket.groupBy("source_key").agg(F.sum("bucket_size").alias("source_size"))
        .withColumn("source", F.when(F.col("source_key") != "", F.expr("substring(source_key, 2)"))),
        ramps, max_repeats).drop("source")
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (by_bucket.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .drop("bucket_size").join(sources, "source_key"))

    within = (Window.partitionBy("source_key", "bucket").orderBy("place")
              .rowsBetween(Window.unboundedPreceding, -1))
    words_before = F.col("bucket_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole_target = F.round("target").cast("long")

    def copy(k: Column) -> Column:
        before = F.col("words_before") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least("size", whole_target - before))
        return F.struct(_position((before + words / 2) / F.greatest("target", F.lit(1.0)), F.col("ramp")).alias("position"),
                        words.alias("words"))

    unread = F.array(F.struct(F.lit(0.0).alias("position"), F.lit(0).cast("long").alias("words")))
    return (
        sized.join(starts, ["source_key", "bucket"])
        .withColumn("words_before", words_before)
        .withColumn("copies", F.when(F.col("size") == 0, unread).otherwise(
            F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), copy), lambda c: c["words"] > 0)))
        .select("doc", "size", "source_size", "target", "copies")
    )


def _position(share: Column, ramp: Column) -> Column:
    """Training progress at which a linear weight has asked for this share of its words.

    Solves (2 start p + (end - start) p^2) / (start + end) = share for p.
    """
    start, total = ramp["start"], ramp["start"] + ramp["end"]
    return share * total / (start + F.sqrt(start * start + (ramp["end"] - start) * total * share))


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """One row per document with the words the mix takes of it, sorted by training position.

    Documents that the mix leaves out come last.
    """
    plan = curriculum(docs, ["doc_id"], **options)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return (plan.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"),
                        F.get("copies", F.lit(0))["position"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for every copy, with the columns of ``docs``, in training order.

    Texts stay whole: a source's last copy is in the mix if at least half of it was to be read.
    """
    copies = (curriculum(docs, docs.columns, **options)
              .select("doc", "size", F.explode("copies").alias("copy"))
              .where(F.col("copy.words") * 2 >= F.col("size")))
    return copies.orderBy("copy.position").select("doc.*")
