"""Words of whole text columns as numpy arrays, without a Python loop per row.

A word is a run of bytes other than the six ASCII white-space characters.
Texts are read in pieces of at most ``PIECE_ROWS`` whole documents and about
``PIECE_BYTES``, so the arrays made per piece stay small whatever the size of
an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The same words for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PIECE_BYTES = 2 << 20
PIECE_ROWS = 4096

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# Letters and digits of ASCII and all bytes of other characters: words without punctuation.
PLAIN = np.zeros(256, bool)
PLAIN[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20181031).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """Consecutive documents: rows ``first`` to ``last`` (exclusive) of a column."""
    first: int
    last: int
    data: np.ndarray      # uint8, the texts one after the other
    offsets: np.ndarray   # int64, where each text starts, and the end


class Words(NamedTuple):
    starts: np.ndarray    # first byte of each word in the piece
    lengths: np.ndarray
    hashes: np.ndarray    # uint64, of the word in lower case (A-Z only)
    bounds: np.ndarray    # document i has the words bounds[i]:bounds[i + 1]


def pieces(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of whole documents; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if len(texts) == 0:
        return
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"").cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = min(first + PIECE_ROWS, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(max(first + 1, last), len(texts))
        yield Piece(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(piece: Piece, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """All words of a piece, each with a 64-bit hash of its lower-case bytes.

    ``word_bytes`` says for each of the 256 bytes whether words consist of it.
    """
    inside = word_bytes[piece.data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = piece.offsets[:-1][piece.offsets[:-1] < len(piece.data)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, piece.offsets)
    if len(starts) == 0:
        return Words(starts, starts, np.empty(0, np.uint64), bounds)
    places = np.flatnonzero(inside)
    begins = np.searchsorted(places, starts)
    lengths = np.diff(np.append(begins, len(places)))
    inner = np.arange(len(places)) - np.repeat(begins, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    hashes = np.add.reduceat(_BYTE_CODES[_LOWER[piece.data[places]]] * powers[inner], begins)
    return Words(starts, lengths, mix(hashes + lengths.astype(np.uint64)), bounds)


def shingle_sets(piece: Piece, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each document, as (documents, hashes of 52 bits).

    Both arrays are sorted by document, then hash.  A document with fewer than
    n words has its whole sequence as its one shingle, one without words none.
    """
    found = words(piece)
    counts = np.diff(found.bounds)
    each = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    documents = np.repeat(np.arange(len(counts)), each)
    at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + found.bounds[:-1][documents]
    hashes = np.zeros(len(at), np.uint64)
    for j in range(n):
        inside = at + j < found.bounds[1:][documents]
        part = np.zeros(len(at), np.uint64)
        part[inside] = found.hashes[at[inside] + j]
        hashes = hashes * _BASE + part
    keys = np.sort((documents.astype(np.uint64) << np.uint64(52)) | (mix(hashes) >> np.uint64(12)))
    keys = keys[np.diff(keys, prepend=keys[:1] ^ np.uint64(1)) != 0]
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)
