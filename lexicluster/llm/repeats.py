"""Removes passages that an earlier document already has, byte by byte.

A byte goes when a string of ``LENGTH`` bytes around it also starts in a document
with a smaller doc_id; the first copy stays.  Suffixes are ordered, and the
nearest ones of earlier documents before and after each give its longest previous
factor.  It matters only whether that has ``LENGTH`` bytes, so suffixes are ordered
no deeper.

All suffixes of a large corpus cannot be sorted together, nor need they be.
Every string of ``LENGTH`` bytes holds an anchor, the ``ANCHOR`` bytes in it
whose hash is smallest, so equal strings hold equal anchors.  Only anchors found
in several texts are kept, with the bytes that strings around them can cover,
and the suffixes around equal anchors are ordered together, one partition of
anchors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.llm.words import mix, pieces

LENGTH, ANCHOR = 50, 24
_BEFORE = LENGTH - ANCHOR                # bytes before an anchor that a string can cover
_AROUND = LENGTH + _BEFORE
_STRINGS = _BEFORE + 1                   # strings of LENGTH bytes around one anchor
# Text whose anchors, and whose surroundings of shared anchors, go to one task; text read at once.
ANCHOR_BYTES, AROUND_BYTES, PIECE_BYTES = 16 << 20, 4 << 20, 1 << 20
_M = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest (or largest) of each ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def anchors(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, position in it, hash) of the anchors of every text of a piece."""
    lengths = np.diff(piece.offsets)
    if len(piece.data) < LENGTH:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    eight = np.lib.stride_tricks.sliding_window_view(piece.data, 8)
    value = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    n = len(piece.data) - ANCHOR + 1
    hashes = mix(mix(mix(value[:n]) * _M + value[8:n + 8]) * _M + value[16:n + 16])
    smallest = _sliding(hashes, _STRINGS, np.minimum)
    # Strings that run over the end of a text do not count.
    starts = np.arange(len(smallest))
    document = np.repeat(np.arange(len(lengths)), lengths)[:len(smallest)]
    smallest = np.where(starts + LENGTH <= piece.offsets[1:][document], smallest, np.uint64(0))
    padded = np.concatenate([np.zeros(_BEFORE, np.uint64), smallest, np.zeros(_BEFORE, np.uint64)])
    at = np.flatnonzero(_sliding(padded, _STRINGS, np.maximum) == hashes)
    document = np.searchsorted(piece.offsets, at, "right") - 1
    return document, at - piece.offsets[document], hashes[at]


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Place of the nearest smaller value before each value, or -1.

    Minima of ever larger blocks tell which block has one; its halves are then followed down.
    """
    minima = [values]
    while len(minima[-1]) > 1:
        odd = len(minima[-1]) % 2
        even = np.append(minima[-1], np.full(odd, np.iinfo(values.dtype).max, values.dtype))
        minima.append(np.minimum(even[::2], even[1::2]))
    places = np.full(len(values), -1)
    left, block = np.arange(len(values)), np.arange(len(values))
    for level, lowest in enumerate(minima[:-1]):
        hit = (block % 2 == 1) & (lowest[block - 1] < values[left])
        at, sought = block[hit] - 1, values[left[hit]]
        for below in minima[:level][::-1]:
            at = 2 * at + (below[2 * at + 1] < sought)
        places[left[hit]] = at
        left, block = left[~hit], block[~hit] // 2
    return places


def has_previous_factor(rank: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor of each suffix has ``LENGTH`` bytes or more.

    Suffixes are given in their order; equal ranks mean that ``LENGTH`` bytes are
    equal.  Of all suffixes of earlier documents, the nearest on either side
    share the most bytes with a suffix, so no other has to be looked at.
    """
    before = previous_smaller(owner)
    after = len(owner) - 1 - previous_smaller(owner[::-1])[::-1]
    return ((before >= 0) & (rank[before] == rank)) | ((after < len(owner)) & (rank[np.minimum(after, len(owner) - 1)] == rank))


def _packed(part: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per part: each column's values in one blob, compressed well before it is shuffled."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    rows = np.split(order, starts[1:]) if len(parts) else []
    return pa.table({"part": pa.array(parts, pa.int32()),
                     **{name: pa.array([zstandard.compress(values[r].tobytes(), 1) for r in rows], pa.binary())
                        for name, values in columns.items()}})


def _read(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(zstandard.decompress(x), kind) for x in table[column].to_pylist()])


def _by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Values gathered into one list per key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else np.empty(0, int)
    bounds = pa.array(np.append(starts, len(keys)), pa.int32())
    return keys[order][starts], [pa.ListArray.from_arrays(bounds, pa.array(c[order].astype(np.int32))) for c in columns]


def _repeated(table: pa.Table, parts: int) -> pa.Table:
    """Positions of the anchors that several texts share, packed by parts of the texts."""
    hashes, keys, at = (_read(table, c, k) for c, k in (("hashes", "u4"), ("keys", "i8"), ("positions", "u4")))
    order = np.lexsort((keys, hashes))
    hashes, keys, at = hashes[order], keys[order], at[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    ends = np.append(starts[1:], len(hashes)) - 1
    several = np.repeat(keys[starts] != keys[ends], ends - starts + 1)
    return _packed(keys[several] % parts, keys=keys[several], positions=at[several])


def _positions(table: pa.Table) -> pa.Table:
    """One row per text with the positions of its shared anchors."""
    keys, at = _read(table, "keys", "i8"), _read(table, "positions", "u4")
    order = np.lexsort((at, keys))
    keys, at = keys[order], at[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (at[1:] != at[:-1]))
    found, (positions,) = _by_key(keys[new], at[new])
    return pa.table({"text_key": found, "positions": positions})


def _covered(table: pa.Table, parts: int) -> pa.Table:
    """Spans that an earlier document has as well, from the bytes around equal anchors; packed by parts of the texts."""
    keys, documents, at = (_read(table, c, k) for c, k in (("keys", "i8"), ("documents", "i8"), ("starts", "i4")))
    low, high = (_read(table, c, "u1") for c in ("low", "high"))
    around = _read(table, "bytes", "u1").reshape(-1, _AROUND)
    # Equal surroundings are ordered once, for the earliest document that has them.
    weights = np.random.default_rng(7).integers(1, 2**63, _AROUND + 2, np.uint64) | np.uint64(1)
    digest = low * weights[-1] + high * weights[-2]
    for i in range(_AROUND):
        digest = digest + mix(around[:, i] + weights[i])
    order = np.lexsort((documents, digest))
    new = np.append(True, digest[order][1:] != digest[order][:-1])
    first = order[new]
    group = np.empty(len(order), int)
    group[order] = np.cumsum(new) - 1

    # Ranks of ever longer strings: the order of the suffixes, as far as LENGTH bytes.
    value = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around[first], 8, axis=1)).view(">u8")[..., 0]
    rank = np.unique(value, return_inverse=True)[1].reshape(value.shape)
    for step in (8, 16, LENGTH - 32):
        pair = rank[:, :-step] * (int(rank.max()) + 1) + rank[:, step:]
        rank = np.unique(pair, return_inverse=True)[1].reshape(pair.shape)
    inside = np.arange(_STRINGS)
    whole = (inside >= low[first][:, None]) & (inside + LENGTH <= high[first][:, None])
    owner = np.where(whole, documents[first][:, None], np.iinfo(np.int64).max)
    suffixes = np.argsort(rank.ravel(), kind="stable")
    by_order = has_previous_factor(rank.ravel()[suffixes], owner.ravel()[suffixes])
    found = np.empty(rank.size, bool)
    found[suffixes] = by_order
    found = found.reshape(rank.shape)[group]
    # Later documents with the same surroundings as the first have all of its strings from it.
    removed = (found | (documents > documents[first][group])[:, None]) & whole[group]

    edge = np.diff(np.pad(removed, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, start = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1] - 1 + LENGTH
    return _packed(keys[row] % parts, keys=keys[row], starts=at[row] + start, ends=at[row] + end)


def _spans(table: pa.Table) -> pa.Table:
    """One row per text with its spans, those that touch joined into one."""
    keys, starts, ends = (_read(table, c, "i8") for c in ("keys", "starts", "ends"))
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], ends[order]
    # Texts one after the other on a single line, so that no span reaches into the next text.
    text = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32
    reach = np.maximum.accumulate(text + ends)
    new = np.append(True, (text + starts)[1:] > reach[:-1])
    last = np.append(new[1:], True)
    found, (starts, ends) = _by_key(keys[new], starts[new], (reach - text)[last])
    return pa.table({"text_key": found, "starts": starts, "ends": ends})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining bytes, one after the other.  A null text is
    empty.  A row without doc_id comes after all others: it loses what they
    have and takes nothing from them.  Rows with the same doc_id do not affect
    each other.
    """
    last = 2**63 - 1
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    place = F.coalesce("doc_id", F.lit(last))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, around_parts = int(size // ANCHOR_BYTES) + 1, int(size // AROUND_BYTES) + 1
    firsts = keyed.groupBy("text_key").agg(F.min(place).alias("first"))
    # "At most", not "equal": an equality would become a second join key, and the texts be shuffled once more for it.
    first_copies = (keyed.join(firsts, "text_key").where(place <= F.col("first"))
                    .select("text_key", place.alias("place"), "text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for piece in pieces(batch["text"], PIECE_BYTES):
                document, at, hashes = anchors(piece)
                # A part holds so few anchors that half a hash tells nearly all apart; the bytes decide later.
                yield from _packed(hashes % np.uint64(parts), hashes=(mix(hashes) >> np.uint64(32)).astype(np.uint32),
                                   keys=keys[piece.first + document], positions=at.astype(np.uint32)).to_batches()

    shared = (first_copies.select("text", "text_key")
              .mapInArrow(find, "part int, hashes binary, keys binary, positions binary")
              .groupBy("part").applyInArrow(lambda table: _repeated(table, parts), "part int, keys binary, positions binary")
              .groupBy("part").applyInArrow(_positions, "text_key long, positions array<int>"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, document, text, positions in zip(*(batch[c].to_pylist() for c in ("text_key", "place", "text", "positions")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                at = np.array(positions, np.int64)
                around = np.lib.stride_tricks.sliding_window_view(np.pad(data, (_BEFORE, LENGTH)), _AROUND)[at]
                value = np.ascontiguousarray(around[:, _BEFORE:_BEFORE + 8]).view(">u8").ravel().astype(np.uint64)
                rows.append((mix(value) % np.uint64(around_parts), np.full(len(at), key), np.full(len(at), document), (at - _BEFORE).astype(np.int32),
                             np.maximum(0, _BEFORE - at).astype(np.uint8),
                             np.minimum(_AROUND, len(data) - at + _BEFORE).astype(np.uint8), around))
                if sum(len(r[0]) for r in rows) > 50_000:
                    yield from _send(rows)
                    rows = []
            yield from _send(rows)

    def _send(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            part, keys, documents, starts, low, high, around = (np.concatenate(c) for c in zip(*rows, strict=True))
            yield from _packed(part, keys=keys, documents=documents, starts=starts, low=low, high=high, bytes=around).to_batches()

    # A row that is there twice may send its surroundings twice; that is cheaper than another exchange of texts.
    spans = (first_copies.join(shared, "text_key")
             .mapInArrow(surroundings, "part int, keys binary, documents binary, starts binary, low binary, high binary, bytes binary")
             .groupBy("part").applyInArrow(lambda table: _covered(table, parts), "part int, keys binary, starts binary, ends binary")
             .groupBy("part").applyInArrow(_spans, "text_key long, starts array<int>, ends array<int>"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, starts, ends in zip(*(batch[c].to_pylist() for c in ("text", "copy", "starts", "ends")), strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if copy and len(data) >= LENGTH:
                    depth[0] = 1
                elif starts:
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, ends, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), data[~gone].tobytes()))
            columns = [*zip(*out, strict=True)] or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(firsts, "text_key").join(spans, "text_key", "left")
            .select("doc_id", "text", (place > F.col("first")).alias("copy"), "starts", "ends")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
