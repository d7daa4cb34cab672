"""Text preparation: clean, tokenise, and keep documents long enough to cluster.

The kept corpus is hash-partitioned by ``doc_id`` once, right after the
map-side cleaning and length filter.  Every per-document step after it (term
counts, the per-document maximum, norms, joins to assignments) then runs
without another shuffle, because a ``doc_id`` partitioning satisfies any
grouping or join whose keys include ``doc_id``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicluster.functions.text import clean_text, tokenize

# Documents must have MORE than this many words to be clustered.
MIN_WORDS = 50
# Characters that are cleaned at once, few enough for a processor's cache.
BLOCK_CHARACTERS = 1 << 18
# Ends each text of a block; a lone surrogate, which no text can hold.
TEXT_END = "\ud800"


def tokenize_docs(docs: DataFrame) -> DataFrame:
    """(doc_id, text) -> (doc_id, tokens): clean, lower-case, split.

    The one-element array keeps later filters on ``tokens`` from cleaning every text twice.
    """
    return docs.select("doc_id", F.explode(F.array(tokenize(clean_text("text")))).alias("tokens"))


def filter_min_words(tokens: DataFrame, more_than: int = MIN_WORDS) -> DataFrame:
    """Keep documents with more than ``more_than`` tokens."""
    return tokens.where(F.size("tokens") > more_than)


@cache
def cleaned_characters(spark: SparkSession) -> np.ndarray:
    """What ``clean_text`` makes of each character, by number: 0 if it is deleted, a space for all white space."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[[ord(c) for c in " \t\n\r\f"]], table[ord(TEXT_END)] = ord(" "), ord("\n")
    others = [c for c in range(ord("!"), sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    # Some thousand characters a text, each on a line of its own.
    parts = [others[i:i + 4096] for i in range(0, len(others), 4096)]
    texts = spark.createDataFrame([("\n".join(map(chr, part)),) for part in parts], "text string")
    for part, row in zip(parts, texts.select(clean_text("text")).collect(), strict=True):
        table[part] = [ord(c) if c else 0 for c in row[0].split("\n")]
    return table


def _cleaned(texts: list[str], characters: np.ndarray) -> list[str]:
    """The words of each text, one space apart."""
    codes = np.frombuffer(TEXT_END.join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = characters[codes]
    codes = codes[codes > 0]
    after_gap = np.append(True, codes[:-1] <= ord(" "))
    codes = codes[~(after_gap & (codes == ord(" ")))]
    return codes.tobytes().decode("utf-32-le").replace(" \n", "\n").split("\n")[:-1]


def kept_lines(docs: DataFrame, more_than: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text) -> (doc_id, value): the words that ``tokenize_docs`` finds, one space apart, if more than ``more_than``.

    Cleaning goes character by character, so whole batches of texts are looked up in one table
    of characters, which takes a fraction of the time of a regular expression for each text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(cleaned_characters(docs.sparkSession))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            blocks = np.cumsum([len(text) for text in texts]) // BLOCK_CHARACTERS
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1), len(texts)]):
                lines = _cleaned(texts[first:last], sent.value)
                kept = [i for i, line in enumerate(lines) if (line.count(" ") + 1 if line else 0) > more_than]
                ids = batch.column("doc_id").slice(first).take(pa.array(kept, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([lines[i] for i in kept], pa.string())], ["doc_id", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    valid = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", valid.alias("text")).mapInArrow(cleaned, f"doc_id {kind}, value string")


def kept_corpus(docs: DataFrame, more_than: int = MIN_WORDS,
                partitioned: bool = True) -> DataFrame:
    """The corpus every clustering job reads: (doc_id, tokens), > 50 words.

    Cleaning and the filter run before the shuffle, so only kept documents
    move.  With ``partitioned`` the result is hash-partitioned by doc_id.
    """
    kept = kept_lines(docs, more_than).select("doc_id", F.array_remove(F.split("value", " "), "").alias("tokens"))
    return kept.repartition("doc_id") if partitioned else kept


def joined_tokens(tokens: DataFrame) -> DataFrame:
    """(doc_id, tokens) -> (doc_id, value): tokens joined by single spaces."""
    return tokens.select("doc_id", F.array_join("tokens", " ").alias("value"))
