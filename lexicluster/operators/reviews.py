"""Raw review records: versions, validation, the change-feed merge, the corpus.

A review may appear several times: exact repeats (same review_id and date)
and later versions (same review_id, later date).  All per-review choices are
``max_by`` aggregations keyed by review_id, which aggregate partially before
the shuffle and need no sort.  Lookups against the businesses and reviewers
tables go through their key sets, broadcast only when their row count is
under a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicluster.functions.text import clean_text, tokenize
from lexicluster.operators.prepare import MIN_WORDS, kept_lines
from lexicluster.session import materialize

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "useful", "funny",
                  "cool", "text", "date")

MERGED_COLUMNS = ("review_id", "user_id", "business_id", "stars", "text", "updated_at",
                  "source")

# Valid ratings and the period a review date must fall in (UTC).
STARS_RANGE = (1, 5)
FIRST_DATE = "2005-01-01 00:00:00Z"
END_DATE = "2019-01-01 00:00:00Z"

# Key sets up to this many rows are broadcast to the side holding the reviews.
MAX_BROADCAST_KEYS = 5_000_000


def extract_text(reviews: DataFrame) -> DataFrame:
    """(review_id, date, text): one row per review version, text as stored."""
    return (reviews.select("review_id", "date", "text")
            .dropDuplicates(["review_id", "date"]))


def latest_versions(reviews: DataFrame, columns: tuple[str, ...] = REVIEW_COLUMNS) -> DataFrame:
    """One row per review_id: the version with the greatest date; only the named columns are read and moved."""
    cols = list(columns)
    return (reviews.groupBy("review_id")
            .agg(F.max_by(F.struct(*cols), "date").alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def latest_in_place(reviews: DataFrame, columns: tuple[str, ...], max_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """What ``latest_versions`` gives, but only reviews with several rows are moved, unless there are more than ``max_keys``."""
    several = materialize(reviews.groupBy(F.col("review_id").alias("key")).agg(F.count("*").alias("n"), F.max("date").alias("last"))
                          .where("n > 1 OR last IS NULL").select("key"), "reviews-with-versions")
    if several.count() > max_keys:
        return latest_versions(reviews, columns)
    same = F.col("review_id").eqNullSafe(F.col("key"))
    once = reviews.join(F.broadcast(several), same, "left_anti").select(*columns)
    return once.unionByName(latest_versions(reviews.join(F.broadcast(several), same, "left_semi"), columns))


def key_set(table: DataFrame, key: str, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Distinct keys of a lookup table with a ``known`` flag, broadcast if small."""
    keys = table.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn(f"known_{key}", F.lit(True))
    keys = keys.persist()
    return F.broadcast(keys) if keys.count() <= max_rows else keys


def _whitespace_only(text: Column) -> Column:
    # (?U) makes \s match every Unicode white-space character.
    return text.isNull() | text.rlike(r"(?U)^\s*$")


def check_reviews(reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame,
                  max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """(record, reasons): one row per (review_id, date), with every reason against it and the rows it counts.

    'repeat' counts the extra copies of a record; every other reason counts
    all of its copies.
    """
    records = (reviews.groupBy("review_id", "date")
               .agg(F.count("*").alias("copies"),
                    F.first(F.struct(*reviews.columns)).alias("record")))
    records = (records
               .withColumns({c: F.col(f"record.{c}") for c in ("text", "stars", "business_id", "user_id")})
               .join(key_set(businesses, "business_id", max_broadcast_keys), "business_id", "left")
               .join(key_set(reviewers, "user_id", max_broadcast_keys), "user_id", "left"))
    lo, hi = STARS_RANGE
    checks = [
        ("repeat", F.col("copies") > 1, F.col("copies") - 1),
        ("null_text", _whitespace_only(F.col("text")), F.col("copies")),
        ("bad_stars", F.col("stars").isNull() | ~F.col("stars").between(lo, hi), F.col("copies")),
        ("bad_date", (F.col("date") < F.lit(FIRST_DATE).cast("timestamp"))
         | (F.col("date") >= F.lit(END_DATE).cast("timestamp")), F.col("copies")),
        ("unknown_business", F.col("known_business_id").isNull(), F.col("copies")),
        ("unknown_user", F.col("known_user_id").isNull(), F.col("copies")),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.struct(F.lit(name).alias("reason"),
                                        rows.cast("long").alias("rows")))
                  for name, cond, rows in checks]),
        lambda r: r.isNotNull())
    return records.select("record", reasons.alias("reasons"))


def quarantined(checked: DataFrame) -> DataFrame:
    """(review_id, date, reason, rows): one row per reason against a checked record."""
    return checked.select("record.review_id", "record.date", F.inline("reasons"))


def passed(checked: DataFrame) -> DataFrame:
    """The checked records with nothing against them, unchanged; of a repeated record, one copy."""
    return checked.where(F.forall("reasons", lambda r: r["reason"] == "repeat")).select("record.*")


# Columns a merged table carries beyond the public ones: the (event_at,
# update_id) of the change last applied to each review, and whether it was a
# delete.  A deleted review stays as a tombstone so that an older change
# arriving later cannot bring it back.
TRACKING_COLUMNS = ("change_event_at", "change_update_id", "deleted")


def start_tracking(current: DataFrame) -> DataFrame:
    """Current reviews (latest versions) as a merge table: source 'base', no change applied."""
    return current.select(
        "review_id", "user_id", "business_id", F.col("stars").cast("int").alias("stars"),
        "text", F.col("date").alias("updated_at"), F.lit("base").alias("source"),
        F.lit(None).cast("timestamp").alias("change_event_at"),
        F.lit(None).cast("long").alias("change_update_id"),
        F.lit(False).alias("deleted"))


def apply_changes(tracked: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a batch of changes to a merge table; the result is a merge table again.

    Per review the batch's winning change has the latest event_at, ties to
    the higher update_id; re-delivered changes are exact copies of one
    update_id and collapse in the same aggregation.  The winner replaces the
    stored row only if it outranks the change already applied (any change
    outranks a base row), so applying batches in any grouping or order, or
    applying one twice, gives the same table.
    """
    change = F.struct("op", "user_id", "business_id", "stars", "text", "event_at", "update_id")
    winners = (updates.groupBy("review_id")
               .agg(F.max_by(change, F.struct("event_at", "update_id")).alias("w")))
    joined = tracked.join(winners, "review_id", "full_outer")
    newer = F.col("w").isNotNull() & (
        F.col("change_event_at").isNull()
        | (F.struct(F.col("w.event_at"), F.col("w.update_id"))
           > F.struct(F.col("change_event_at"), F.col("change_update_id"))))
    is_delete = F.col("w.op") == "delete"

    def pick(feed, kept, on_delete=None):
        on_delete = F.lit(None) if on_delete is None else on_delete
        return (F.when(newer & is_delete, on_delete)
                .when(newer, feed).otherwise(kept))

    return joined.select(
        "review_id",
        pick(F.col("w.user_id"), F.col("user_id")).alias("user_id"),
        pick(F.col("w.business_id"), F.col("business_id")).alias("business_id"),
        pick(F.col("w.stars"), F.col("stars")).cast("int").alias("stars"),
        pick(F.col("w.text"), F.col("text")).alias("text"),
        pick(F.col("w.event_at"), F.col("updated_at"), F.col("w.event_at")).alias("updated_at"),
        pick(F.lit("feed"), F.col("source"), F.lit("feed")).alias("source"),
        pick(F.col("w.event_at"), F.col("change_event_at"), F.col("w.event_at"))
        .alias("change_event_at"),
        pick(F.col("w.update_id"), F.col("change_update_id"), F.col("w.update_id"))
        .cast("long").alias("change_update_id"),
        pick(F.lit(False), F.col("deleted"), F.lit(True)).alias("deleted"))


def current_rows(tracked: DataFrame) -> DataFrame:
    """The public reviews table of a merge table: live rows, public columns."""
    return tracked.where(~F.col("deleted")).select(*MERGED_COLUMNS)


def merge_changes(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a whole change feed to the current reviews (one row per review_id).

    A delete removes the review; an upsert replaces it (source 'feed',
    updated_at = event_at, nulls taken from the change); reviews without
    changes keep their row (source 'base', updated_at = date); a delete of
    an unknown review changes nothing.  The latest change by event_at wins,
    ties to the higher update_id; arrival order plays no part.
    """
    return current_rows(apply_changes(start_tracking(current), updates))


def history(reviews: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each review, from its start until the next version or delete.

    (review_id, valid_from, valid_to, user_id, business_id, stars, text, source);
    ``valid_to`` is null for the version in force.  Any change outranks the
    original records: those dated at or after a review's first change are left
    out.  Of changes at the same time the one with the highest update_id counts.

    Texts are shuffled only to find copies.  The ends are worked out on the starting times
    alone, within a day first and then from day to day, so a review that is edited all the
    time is no hot spot.
    """
    content = ("user_id", "business_id", "stars", "text")
    base = reviews.select("review_id", F.col("date").alias("start"), F.lit(None).cast("long").alias("update_id"),
                          F.lit("upsert").alias("op"), *content)
    feed = updates.select("review_id", F.col("event_at").alias("start"), "update_id", "op", *content)
    versions = (base.unionByName(feed).groupBy("review_id", "start")
                .agg(F.max_by(F.struct("op", "update_id", *content), F.coalesce("update_id", F.lit(-2**63))).alias("v")))
    changed = updates.groupBy("review_id").agg(F.min("event_at").alias("first_change"))
    times = (base.select("review_id", "start", F.lit(False).alias("change"))
             .unionByName(feed.select("review_id", "start", F.lit(True).alias("change"))))
    starts = (times.groupBy("review_id", "start").agg(F.max("change").alias("change")).join(changed, "review_id", "left")
              .where(F.col("change") | F.col("first_change").isNull() | (F.col("start") < F.col("first_change")))
              .select("review_id", "start", F.floor(F.unix_seconds("start") / 86400).alias("day")))
    next_day = F.lead("opens").over(Window.partitionBy("review_id").orderBy("day"))
    days = starts.groupBy("review_id", "day").agg(F.min("start").alias("opens")).withColumn("next_day", next_day)
    same_day = F.lead("start").over(Window.partitionBy("review_id", "day").orderBy("start"))
    periods = (starts.withColumn("same_day", same_day).join(days, ["review_id", "day"])
               .select("review_id", "start", F.coalesce("same_day", "next_day").alias("valid_to")))
    return (versions.where("v.op <> 'delete'").join(periods, ["review_id", "start"])
            .select("review_id", F.col("start").alias("valid_from"), "valid_to", *[f"v.{c}" for c in content],
                    F.when(F.col("v.update_id").isNull(), "base").otherwise("feed").alias("source")))


def prepared_corpus(reviews: DataFrame, more_than: int = MIN_WORDS,
                    latest: bool = True) -> DataFrame:
    """(review_id, value): latest version, cleaned, > 50 words, tokens joined by spaces."""
    rows = latest_versions(reviews, ("review_id", "text")) if latest else reviews
    return kept_lines(rows.select(F.col("review_id").alias("doc_id"), "text"), more_than).withColumnRenamed("doc_id", "review_id")


def corpus_line_checks(lines: DataFrame, more_than: int = MIN_WORDS) -> DataFrame:
    """Lines of a prepared corpus that break its promise: (line_no, reason, first_line_no).

    Reasons: empty, short (1..50 tokens), not_clean (cleaning changes it),
    spacing (not its white-space-separated tokens joined by single spaces)
    and repeat (an earlier line holds the same value; first_line_no names
    the earliest).  Repeats are found by a SHA-256 digest of the line.  The other
    reasons are worked out where the lines are read, so no text is shuffled, and only
    digests that occur more than once are looked up.
    """
    n_tokens = F.size(tokenize(clean_text("value")))
    raw_tokens = F.filter(F.split(F.col("value"), r"(?U)\s+"), lambda t: t != F.lit(""))

    def reason(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    checked = lines.select("line_no", F.array_compact(F.array(
        reason(n_tokens == 0, "empty"),
        reason((n_tokens >= 1) & (n_tokens <= more_than), "short"),
        reason(clean_text("value") != F.col("value"), "not_clean"),
        reason(F.array_join(raw_tokens, " ") != F.col("value"), "spacing"))).alias("reasons"))
    digests = lines.select("line_no", F.sha2(F.col("value"), 256).alias("digest"))
    repeated = (digests.groupBy("digest").agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("n"))
                .where(F.col("n") > 1))
    repeats = (digests.join(repeated, "digest").where(F.col("first_line_no") < F.col("line_no"))
               .select("line_no", F.lit("repeat").alias("reason"), "first_line_no"))
    return (checked.select("line_no", F.explode("reasons").alias("reason"), F.lit(None).cast("long").alias("first_line_no"))
            .unionByName(repeats))
