"""Licences, filters and token alignment against plain versions on made-up texts."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lexicluster.llm import decontamination, filter_audit, licences, token_alignment

MIT = licences.NOTICES[8].text
# Made-up texts: null, empty, repeated, very long and mixed ones.
TEXTS = [None, "", " ", "MIT License, mit-license and MIT\nLICENSE", "the general public license of the Apache License",
         "mit", "license mit", "été mit license ñ", "word " * 40000 + "MIT License", "MIT license " * 3, "MIT license " * 3,
         "# " + MIT.replace("and associated documentation files", "with all its parts, manuals and papers").upper(),
         "a permission to deal with software and to use copies", "Ab" * 30, "x$y " * 250, "\t\n\x0b\x0c\r", "😀 emoji \x00 zero",
         "aaaa" * 5000, "中文字符和 English mixed", "<|endoftext|> <s> ▁ <0x41>", "tab\tand  two   spaces\n\n\nlines",
         " ".join(f"w{i * i}" for i in range(400)), " leading", "trailing "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 3 else None, 1) for i, text in enumerate(TEXTS)] + [(None, "mit license", "fr", 1), (5, "mit", "en", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_phrases_are_found_wherever_they_stand(docs):
    found = licences.find_licences(docs, licences.licence_index(docs)).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(row.text))
        expected = {(n, i) for n, phrase in enumerate(licences.PHRASES) for parts in [phrase.text.split()]
                    for i in range(len(words)) if words[i:i + len(parts)] == parts}
        assert row.licences.n_words == len(words)
        assert {(m.template, m.first_word) for m in row.licences.matches if m.template < 3} == expected
        notices = {m.label for m in row.licences.matches if m.template >= 3}
        assert notices == ({"mit"} if row.doc_id == 11 else set())


def test_scans_of_an_empty_table(docs):
    empty = docs.where("false")
    assert licences.find_licences(empty, licences.licence_index(empty)).count() == 0
    assert token_alignment.link_statistics(empty, token_alignment.default_tokenizers()).count() == 0
    labels = empty.selectExpr("doc_id", "1 as quality", "0 as toxic")
    assert filter_audit.audit(empty, labels).count() == 0


def test_equal_hashes_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(filter_audit, "_span_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    piece = next(filter_audit.pieces(filter_audit.pa.array(["one two one", "two a-very-long-word a-very-long-worm a-very-long-word"])))
    assert filter_audit.measure(piece)[1].tolist() == [2, 3]


def test_audit_counts_every_order(spark, docs):
    labels = spark.createDataFrame([(3, 1, 0), (14, 0, 1), (14, 1, 1), (10, 1, None), (99, 1, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = {3, 14, 10}, {14}
    seen, failing = set(), []
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is None, r.doc_id)):
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "E": row.doc_id is not None and any(t == text and i < row.doc_id for i, t in seen)}
        if row.doc_id is not None:
            seen.add((row.doc_id, text))
        failing.append((row.doc_id, row.lang or "", {f for f, failed in fails.items() if failed}))
    expected = defaultdict(Counter)
    shapley = Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for doc_id, part, fails in failing:
            first = min((order.index(f) for f in fails), default=9)
            for step, letter in enumerate(order):
                expected[part, order, step + 1].update(
                    kept=step < first, removed=step == first, redundant=letter in fails and step > first, unique_fails=fails == {letter},
                    good_lost=step == first and doc_id in good, toxic_lost=step == first and doc_id in toxic)
                shapley[part, letter] += step == first
    rows = filter_audit.audit(docs, labels).collect()
    assert len(rows) == len(expected)
    for row in rows:
        figures = expected[row.part, row.filter_order, row.step]
        assert {name: row[name] for name in figures} == dict(figures)
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def plain_alignment(text, a_side, b_side):
    """Groups and links by walking both token lists byte by byte."""
    a, b = a_side.encode([text])[0], b_side.encode([text])[0]
    owner = [[t for t, i in enumerate(ids) for _ in side.tokens[i]] for ids, side in ((a, a_side), (b, b_side))]
    if not text or b"".join(b_side.tokens[i] for i in b) != b" " + text.encode():
        return [], []
    links = list(dict.fromkeys(zip(*owner, strict=True)))
    groups = [([], [])]
    for at, (x, y) in enumerate(zip(*owner, strict=True)):
        nexts = [o[at + 1] if at + 1 < len(o) else None for o in owner]
        for side, token, following, ids in ((0, x, nexts[0], a), (1, y, nexts[1], b)):
            if token != following:
                groups[-1][side].append(int(ids[token]))
        if nexts[0] != x and nexts[1] != y:
            groups.append(([], []))
    return groups[:-1], [(int(a[x]), int(b[y])) for x, y in links]


@pytest.mark.parametrize("most_broadcast_pairs", [0, 1 << 20])
def test_alignment_matches_a_plain_walk(docs, most_broadcast_pairs):
    tokenizers = token_alignment.default_tokenizers()
    sides = token_alignment.ByteTokens(tokenizers[0].file), token_alignment.PieceTokens(tokenizers[1].file)
    rows = docs.collect()
    plain = {row.text: plain_alignment(row.text or "", *sides) for row in rows}
    counts = Counter(link for row in rows for link in plain[row.text][1])
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = Counter()
    for row in rows:
        groups, links = plain[row.text]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected[row.doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                 sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                 hashlib.sha256(written.encode()).hexdigest() if groups else ""] += 1
    found = token_alignment.link_statistics(docs, tokenizers, most_broadcast_pairs).collect()
    assert Counter(tuple(row) for row in found) == expected
    for row in token_alignment.align(docs, tokenizers).collect():
        x, groups = row.alignment, plain[row.text][0]
        assert list(zip(x.a_end, x.b_end, strict=True)) == list(itertools.accumulate(
            ((len(a), len(b)) for a, b in groups), lambda s, g: (s[0] + g[0], s[1] + g[1])))


def test_common_ends_of_random_offsets():
    rng = np.random.default_rng(3)
    for share in (0.05, 0.5, 0.95):
        both = rng.random(5000) < share
        a, b = (np.flatnonzero(np.append(both | (rng.random(5000) < 0.3), True)) for _ in (0, 1))
        i, j = token_alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def test_large_benchmarks_are_searched_in_parts(spark):
    # Made-up test items.
    items = [(i, f"What is the secret word number {i} of chest {i * 31} in hall {i * 17}? Answer: {'abcdefghij'[i] * 7} {i}") for i in range(10)]
    benchmark = spark.createDataFrame([*items, (None, "x"), (11, None)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"Intro text. {text} More text.") for i, text in items] + [(99, None)], "doc_id long, text string")
    assert len(decontamination.item_parts(benchmark, 300)) > 1
    for most_bytes in (300, 1 << 20):
        found = decontamination.find_benchmark_leaks(docs, benchmark, most_bytes=most_bytes)
        assert found.columns == ["doc_id", "text", "leaks"]
        for row in found.collect():
            assert row.doc_id in [x.item_id for x in row.leaks] or row.doc_id == 99
