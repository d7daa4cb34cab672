"""Shows how quality filters overlap: what each one removes wherever it stands in their order.

The measures that the filters need come from one pass of a finite-state
transducer over the bytes of a text: a table gives, for the state (inside a word
or not) and the next byte, what to count and where a word begins or ends.  Word
spans then enter a hash table in which equal hashes only count as one word once
their bytes are equal.

Null text counts as empty.  A document without a part belongs to the part ``''``;
one without a doc_id is measured, but is never a later copy of another.  Repeated
rows count once each; labels given twice hold if any of them does.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexicluster.llm.words import Piece, mix, pieces
from lexicluster.session import materialize

# What the transducer puts out for a byte.
_BEGIN, _END, _CAPITAL, _CONTINUES, _SYMBOL = 1, 2, 4, 8, 16
SYMBOLS = b"#$%&*|"
MEASURES = ["n_words", "n_distinct", "n_capitals", "n_code_points", "n_symbols"]
# A document fails a filter where the expression over its measures holds.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_code_points",
    "D": "n_symbols > 0",
}
REPEATED = "E"   # the text of an earlier document


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """(next state by byte, output by state and byte); state 1 is inside a word."""
    inside = np.ones(256, np.uint8)
    inside[[0x20, *range(0x09, 0x0E)]] = 0
    out = np.zeros((2, 256), np.uint8)
    out[:, ord("A"):ord("Z") + 1] |= _CAPITAL
    out[:, 0x80:0xC0] |= _CONTINUES
    out[:, list(SYMBOLS)] |= _SYMBOL
    out[0, inside == 1] |= _BEGIN
    out[1, inside == 0] |= _END
    return inside, out.ravel()


_INSIDE, _OUTPUT = _transducer()
_CODES = np.random.default_rng(8).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_TAILS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span that does not depend on where it stands."""
    powers, back = (np.cumprod(np.full(len(data) + 1, b, np.uint64)) for b in (_BASE, _INVERSE))
    summed = np.append(np.uint64(0), np.cumsum(_CODES[data] * powers[:-1]))
    return mix((summed[ends] - summed[starts]) * back[starts])


def _first_of_kind(data: np.ndarray, document: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which spans hold a word that no other chosen span of the same document holds."""
    n = len(starts)
    hashes, lengths = _span_hashes(data, starts, ends), ends - starts
    eight = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)).tobytes(), strides=(1,))
    mask = (1 << (2 * n).bit_length()) - 1
    slot = (mix(hashes + document.astype(np.uint64) * np.uint64(_BASE)) & np.uint64(mask)).astype(np.int64)
    table = np.full(mask + 1, -1, np.int64)
    first, left = np.zeros(n, bool), np.arange(n)
    while len(left):
        free = table[slot[left]] < 0
        table[slot[left[free]]] = left[free]
        owner = table[slot[left]]
        first[owner[owner == left]] = True
        left, owner = left[owner != left], owner[owner != left]
        same = (document[left] == document[owner]) & (lengths[left] == lengths[owner]) & (hashes[left] == hashes[owner])
        # Compare the bytes, eight at a time, of those still alike.
        check, at = np.flatnonzero(same), 0
        while len(check):
            a, b = starts[left[check]] + at, starts[owner[check]] + at
            rest = lengths[left[check]] - at
            equal = ((eight[a] ^ eight[b]) & _TAILS[np.minimum(rest, 8)]) == 0
            same[check[~equal]] = False
            check, at = check[equal & (rest > 8)], at + 8
        left = left[~same]
        slot[left] = (slot[left] + 1) & mask
    return first


def measure(piece: Piece) -> list[np.ndarray]:
    """The columns of MEASURES for the texts of a piece."""
    data, offsets = piece.data, piece.offsets
    state = np.zeros(len(data) + 1, np.uint16)
    state[1:] = _INSIDE[data]
    to_the_end = offsets[1:][(np.diff(offsets) > 0) & (state[offsets[1:]] == 1)]
    state[offsets] = 0
    out = np.append(_OUTPUT[(state[:-1] << 8) | data], np.uint8(0))
    out[to_the_end] |= _END

    def counted(bit: int) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(out[:-1] & bit), offsets))

    starts, ends = np.flatnonzero(out & _BEGIN), np.flatnonzero(out & _END)
    document = np.searchsorted(offsets, starts, "right") - 1
    n = len(offsets) - 1
    distinct = np.bincount(document[_first_of_kind(data, document, starts, ends)], minlength=n)
    return [np.bincount(document, minlength=n), distinct, counted(_CAPITAL),
            np.diff(offsets) - counted(_CONTINUES), counted(_SYMBOL)]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Words, distinct words, capitals A-Z, code points and symbols of each text."""
    parts = [measure(piece) for piece in pieces(texts)]
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, int)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def failures(docs: DataFrame, part: str, filters: dict[str, str] = FILTERS) -> DataFrame:
    """(doc_id, part, fails): the filters that each document fails, as bits in their order; a repeated text is the last bit."""
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(filters.values())]
    checked = materialize(
        docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                    F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), text_measures("text").alias("m"))
        .select("doc_id", "part", "digest", "m.*")
        .select("doc_id", "part", "digest", sum(bits, F.lit(0)).alias("fails")), "filter-failures")
    # Joined on text and doc_id together, so that copies of one text do not meet in one task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return checked.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(repeated, 1 << len(filters)).otherwise(0)).alias("fails"))


def _steps(letters: str) -> Column:
    """One row for each step of each order: (filter_order, step, bit, earlier), the last two as bits of filters."""
    rows = []
    for order in permutations(letters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            rows.append(f"named_struct('filter_order', '{''.join(order)}', 'step', {step}, 'bit', {bit}, 'earlier', {earlier})")
            earlier |= bit
    return F.expr(f"inline(array({', '.join(rows)}))")


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang", filters: dict[str, str] = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, within each part of the documents.

    ``labels`` has (doc_id, quality, toxic), 1 or 0.  Documents are counted by the
    filters that they fail and their labels first, so the orders are worked out on
    at most a few rows for each part.  ``shapley`` adds up what the filter removes
    over all orders.
    """
    letters = "".join(filters) + REPEATED
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kinds = (failures(docs, part, filters).join(known, "doc_id", "left")
             .groupBy("part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.count("*").alias("n")))
    fails, bit, earlier = F.col("fails"), F.col("bit"), F.col("earlier")
    failed, there = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(earlier) == 0
    share = F.lit(factorial(len(letters))) / F.bit_count("fails")

    def total(condition: Column, n: Column | str = "n") -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(n) if isinstance(n, str) else n)), F.lit(0)).cast("long")

    return kinds.select("*", _steps(letters)).groupBy("part", "filter_order", "step").agg(
        total(there & ~failed).alias("kept"), total(there & failed).alias("removed"),
        total(~there & failed).alias("redundant"), total(fails == bit).alias("unique_fails"),
        total(there & failed & F.col("good")).alias("good_lost"), total(there & failed & F.col("toxic")).alias("toxic_lost"),
        total(failed, F.col("n") * share).alias("shapley"))
