"""Aligns the tokens of two tokenizers and counts which of them stand for the same text.

Both sides are arrays of the byte offsets at which tokens end.  Where tokens
correspond one to one, the two arrays agree along a diagonal: at the same shift
between their indexes.  Such runs are skipped by comparing stretches of doubling
length; where they differ, the side that is behind moves on until both end
together again, which closes an irregular group and gives the next shift.  Many
stretches of the arrays are walked at once.

A text whose tokens do not give back its bytes, after one leading space, has no
tokens, as have null and empty texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicluster.llm.words import pieces
from lexicluster.session import materialize, new_output_path

# How a byte-level tokenizer cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 128               # tokens between the places where walks begin
FIRST_PROBE = 4
PIECE_BYTES = 1 << 20       # text that is aligned at once
MOST_BROADCAST_PAIRS = 8_000_000
_NO_TOKENS = np.empty(0, np.int64)


class Tokenizer(NamedTuple):
    """A tokenizer's file as it is, so that tasks need not find it on their machine."""
    kind: str                # "byte" (a byte-level BPE in JSON) or "piece" (a SentencePiece model)
    file: bytes


def read_tokenizer(path: str) -> Tokenizer:
    with open(path, "rb") as file:
        return Tokenizer("byte" if path.endswith(".json") else "piece", file.read())


def default_tokenizers(folder: str | None = None) -> tuple[Tokenizer, Tokenizer]:
    """The byte-level and the SentencePiece tokenizer of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(read_tokenizer(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


class ByteTokens:
    """Byte-level BPE whose token ids are also the order of its merges."""

    def __init__(self, file: bytes):
        model = json.loads(file)
        added = {token["content"] for token in model["added_tokens"]}
        # Bytes without a printable character of their own stand as the characters from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = (b for b in range(256) if b not in printable)
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        if [model["model"]["vocab"][a + b] for a, b in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the ids of this tokenizer do not follow its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(" " + text, disallowed_special=()) for text in texts]


class PieceTokens:
    """SentencePiece, which adds the leading space itself."""

    def __init__(self, file: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        ids = range(self.model.vocab_size())
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in zip(ids, self.model.id_to_piece(list(ids)), strict=True)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(tokenizer: Tokenizer) -> ByteTokens | PieceTokens:
    return (ByteTokens if tokenizer.kind == "byte" else PieceTokens)(tokenizer.file)


def _close_groups(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From each pair of indexes, the next at which both sides end together."""
    i, j = i.copy(), j.copy()
    open_ = np.flatnonzero(a[i] != b[j])
    while len(open_):
        end_a, end_b = a[i[open_]], b[j[open_]]
        i[open_] += end_a < end_b
        j[open_] += end_b < end_a
        open_ = open_[a[i[open_]] != b[j[open_]]]
    return i, j


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens of each side that end where one of the other side ends.

    ``a`` and ``b`` are rising offsets whose last ones are equal.
    """
    if not len(a):
        return _NO_TOKENS, _NO_TOKENS
    i = np.arange(0, len(a), STRETCH)
    i, j = _close_groups(a, b, i, np.searchsorted(b, a[i]))
    i, first = np.unique(i, return_index=True)
    j = j[first]
    found = [(i, j)]
    limit = np.append(i[1:], len(a))
    i, j, probe = i + 1, j + 1, np.full(len(i), FIRST_PROBE)
    while True:
        going = i < limit
        i, j, limit, probe = i[going], j[going], limit[going], probe[going]
        if not len(i):
            break
        length = np.minimum(np.minimum(probe, limit - i), len(b) - j)
        starts = np.cumsum(length) - length
        step = np.arange(length.sum()) - np.repeat(starts, length)
        at_a, at_b = np.repeat(i, length) + step, np.repeat(j, length) + step
        run = np.minimum.reduceat(np.where(a[at_a] == b[at_b], len(a), step), starts)
        run = np.minimum(run, length)
        same = step < np.repeat(run, length)
        found.append((at_a[same], at_b[same]))
        i, j = i + run, j + run
        probe = probe * 2
        differ = np.flatnonzero(run < length)
        if len(differ):
            closed = _close_groups(a, b, i[differ], j[differ])
            inside = closed[0] < limit[differ]
            found.append((closed[0][inside], closed[1][inside]))
            i[differ], j[differ], probe[differ] = closed[0] + 1, closed[1] + 1, FIRST_PROBE
    i, j = (np.concatenate(side) for side in zip(*found, strict=True))
    order = np.argsort(i, kind="stable")
    return i[order], j[order]


class Aligned(NamedTuple):
    """The tokens of consecutive texts on both sides, and where groups of them end."""
    bounds: tuple[np.ndarray, np.ndarray]   # text t has the tokens bounds[t]:bounds[t + 1] of each side
    ids: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]     # byte offsets
    last: tuple[np.ndarray, np.ndarray]     # the last token of each group, on each side

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of both sides that share bytes: one pair for each stretch between two neighbouring ends."""
        (a, b), (last_a, last_b) = self.ends, self.last
        alone = np.ones(len(b), bool)
        alone[last_b] = False
        alone = b[alone]
        total = len(a) + len(alone)
        of_b = np.zeros(total, bool)
        of_b[np.searchsorted(a, alone) + np.arange(len(alone))] = True
        of_a = ~of_b
        of_b[np.flatnonzero(of_a)[last_a]] = True
        return np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b

    def written(self) -> list[memoryview]:
        """The groups of each text as ``a1,a2|b1;a3|b2``, in bytes."""
        places, codes = [], []
        for side, mark in enumerate((b"|", b";")):
            ids, last = self.ids[side], self.last[side]
            closes = np.zeros(len(ids), bool)
            closes[last] = True
            group = np.cumsum(closes) - closes
            before = np.append(-1, self.last[1 - side]) + 1      # tokens of the other side up to each group
            places.append(np.arange(len(ids)) + before[group + side])
            bits = 17 if len(ids) == 0 else max(17, int(ids.max()).bit_length())
            codes.append(np.where(closes, _decimals(mark, bits)[ids], _decimals(b",", bits)[ids]))
        row = np.empty(len(places[0]) + len(places[1]), np.uint64)
        for at, code in zip(places, codes, strict=True):
            row[at] = code
        characters = row.view(np.uint8)
        used = characters != 0
        lengths = used.reshape(-1, 8).sum(1)
        text = memoryview(characters[used])
        bounds = np.append(0, np.cumsum(lengths))[self.bounds[0] + self.bounds[1]]
        return [text[first:max(first, end - 1)] for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@lru_cache(maxsize=8)
def _decimals(mark: bytes, bits: int) -> np.ndarray:
    """Each number of so many bits in decimal digits and a mark, as the eight bytes of an integer."""
    return np.array([b"%d%s" % (i, mark) for i in range(1 << bits)], "S8").view(np.uint64)


def align_texts(texts: pa.Array, tokenizers: tuple[Tokenizer, Tokenizer]) -> Iterator[Aligned]:
    """Encode and align a column of texts, piece by piece."""
    sides = [_loaded(t) for t in tokenizers]
    lengths = [np.array([len(t) for t in side.tokens]) for side in sides]
    for piece in pieces(texts, PIECE_BYTES):
        raw = [b" " + x if x else b"" for x in texts.slice(piece.first, piece.last - piece.first).cast(pa.binary()).to_pylist()]
        held = [t for t, x in enumerate(raw) if x]
        encoded = [side.encode([raw[t][1:].decode() for t in held]) for side in sides]
        counts, ids = np.zeros((2, len(raw)), np.int64), ([], [])
        for t, *both in zip(held, *encoded, strict=True):
            if all(b"".join([side.tokens[i] for i in these]) == raw[t] for side, these in zip(sides, both, strict=True)):
                for side in (0, 1):
                    counts[side, t] = len(both[side])
                    ids[side].append(both[side])
        flat = tuple(np.fromiter(chain.from_iterable(side), np.int64, counts[n].sum()) for n, side in enumerate(ids))
        ends = tuple(np.cumsum(lengths[n][flat[n]]) for n in (0, 1))
        bounds = tuple(np.append(0, np.cumsum(counts[n])) for n in (0, 1))
        yield Aligned(bounds, flat, ends, common_ends(*ends))


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _joined(arrays: list[pa.Array], empty: pa.DataType) -> pa.Array:
    return pa.concat_arrays(arrays) if arrays else pa.array([], empty)


def align(docs: DataFrame, tokenizers: tuple[Tokenizer, Tokenizer], alignment: str = "alignment") -> DataFrame:
    """``docs`` with the tokens of both tokenizers for its column ``text``, and their groups.

    ``alignment`` has the ids ``a`` and ``b``, and for each group how many tokens
    of each side there are up to its end (``a_end``, ``b_end``).  A column of that
    name is replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    fields = ["a", "b", "a_end", "b_end"]

    @F.arrow_udf(", ".join(f"{name} array<int>" for name in fields))
    def aligned(texts: pa.Array) -> pa.Array:
        rows = []
        for x in align_texts(texts, shared.value):
            groups = np.searchsorted(x.last[0], x.bounds[0])
            text = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
            columns = [_lists(x.bounds[n], x.ids[n]) for n in (0, 1)]
            columns += [_lists(groups, x.last[n] + 1 - x.bounds[n][text]) for n in (0, 1)]
            rows.append(pa.StructArray.from_arrays(columns, fields))
        return _joined(rows, pa.struct([(name, pa.list_(pa.int32())) for name in fields]))

    return docs.withColumn(alignment, aligned("text"))


def _linked(docs: DataFrame, tokenizers: tuple[Tokenizer, Tokenizer], shift: int, wide: bool) -> DataFrame:
    """Counts and digest of the groups of each text, and its links, each as one number: a's id, ``shift`` bits, b's id."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    number = pa.int64() if wide else pa.int32()
    fields = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(), "links": pa.list_(number)}

    @F.arrow_udf(f"n_a long, n_b long, n_groups long, groups_sha256 string, links array<{'long' if wide else 'int'}>")
    def linked(texts: pa.Array) -> pa.Array:
        rows = []
        for x in align_texts(texts, shared.value):
            a, b = x.links()
            digests = [hashlib.sha256(text).hexdigest() if len(text) else "" for text in x.written()]
            pairs = (x.ids[0][a] << shift | x.ids[1][b]).astype(number.to_pandas_dtype())
            links = pa.ListArray.from_arrays(pa.array(np.searchsorted(a, x.bounds[0]), pa.int32()), pa.array(pairs))
            rows.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(x.bounds[0])), pa.array(np.diff(x.bounds[1])),
                 pa.array(np.diff(np.searchsorted(x.last[0], x.bounds[0]))), pa.array(digests, pa.string()), links], list(fields)))
        return _joined(rows, pa.struct(list(fields.items())))

    return docs.select("doc_id", F.monotonically_increasing_id().alias("row"), linked("text").alias("x")).select("doc_id", "row", "x.*")


def link_statistics(docs: DataFrame, tokenizers: tuple[Tokenizer, Tokenizer],
                    most_broadcast_pairs: int = MOST_BROADCAST_PAIRS) -> DataFrame:
    """How well the tokens of each text correspond, judged by all texts: one row per row of ``docs``.

    Tokens of both sides are linked where they share bytes, and a pair of ids
    counts as many links as all texts have of it.  ``n_links`` are the text's
    links, ``n_best`` those whose pair is the commonest of its id on side b, and
    ``count_sum`` adds up the counts of all of them.  Texts are encoded once; their
    links are written to the shared folder and read for both passes.
    """
    spark = docs.sparkSession
    sizes = [len(_loaded(t).tokens) for t in tokenizers]
    shift = (sizes[1] - 1).bit_length()
    path = new_output_path(spark, "token-links")
    _linked(docs, tokenizers, shift, (sizes[0] - 1).bit_length() + shift > 32).write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)
    links = texts.select("row", F.explode("links").alias("pair"))

    counted = materialize(links.groupBy("pair").agg(F.count("*").alias("n")), "token-pairs")
    id_b = F.col("pair").bitwiseAND(F.lit((1 << shift) - 1))
    # One row for each id of side b: never more than its vocabulary.
    most = counted.groupBy(id_b.alias("id_b")).agg(F.max("n").alias("most"))
    scored = counted.withColumn("id_b", id_b).join(F.broadcast(most), "id_b").select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    if counted.count() <= most_broadcast_pairs:
        scored, times = F.broadcast(scored), F.lit(1)
    else:
        links, times = links.groupBy("row", "pair").agg(F.count("*").alias("times")), F.col("times")
    judged = links.join(scored, "pair").groupBy("row").agg(F.sum(F.col("best") * times).alias("n_best"), F.sum(F.col("n") * times).alias("count_sum"))
    # The links themselves stay behind when texts and their figures are joined.
    counts = texts.select("doc_id", "row", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), "groups_sha256")
    return counts.join(judged, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256")
