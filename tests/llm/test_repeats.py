"""Repeat removal against a plain count of all byte strings of the length, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tideway.llm import repeats

LENGTH = 100


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdefgh éß ") for _ in range(n))
    passage, other = prose(300), prose(150)
    texts: list[str | None] = [None, "", "a" * 700, "ab" * 400, "ba" * 90, prose(99), prose(5000)]
    texts += [prose(rng.randrange(200)) + passage[rng.randrange(60):] + prose(rng.randrange(200)) for _ in range(420)]
    texts += [prose(50) + other + prose(30) + passage[:140] + other for _ in range(3)]
    for _ in range(40):  # copies with edits
        base = list(prose(900))
        for _ in range(rng.randrange(1, 5)):
            own = base[:]
            for _ in range(rng.randrange(6)):
                own[rng.randrange(900)] = "X"
            texts.append("".join(own))
    return [*texts, texts[6], prose(80) + passage + "tail-of-two", passage[100:] + "tail-of-two" * 9]


def expected(texts: list[str | None]) -> list[tuple[int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i: i + LENGTH]] > 1:
                gone[i: i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("array_rows", [200, 20])
def test_bytes_removed_equal_a_plain_count(spark, monkeypatch, array_rows):
    monkeypatch.setattr(repeats, "ARRAY_ROWS", array_rows)
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, kept string").repartition(4)
    rows = {r.doc_id: r for r in repeats.without_repeats(docs, LENGTH).collect()}
    assert len(rows) == len(texts)
    for k, want in enumerate(expected(texts)):
        assert (rows[k].n_removed, rows[k].n_spans, bytes(rows[k].kept)) == want, (k, texts[k])
    assert repeats.without_repeats(docs.limit(0), LENGTH).count() == 0


def test_windows_of_many_texts_come_as_runs():
    """One row for each stretch that repeats, however many windows and texts share it."""
    rng = random.Random(3)
    passage = bytes(rng.choices(range(97, 123), k=300))
    texts = [bytes([128 + k]) + passage + bytes([128 + k]) for k in range(120)]
    assert [*repeats.equal_windows(texts, LENGTH)] == [(k, 1, 202) for k in range(120)]
    assert [*repeats.equal_windows([passage, passage[::-1]], LENGTH)] == []


def test_equal_windows_at_a_crowded_anchor_meet():
    """Every window is dealt once, and equal ones have the same core whatever stands around them."""
    rng = random.Random(3)
    passage = bytes(rng.choices(range(97, 123), k=LENGTH + 20))
    cores = []
    for before in (b"", b"some words before"):
        text, at = before + passage + before, len(before)
        parts = [*repeats.core_contexts(text, 0, len(text) - LENGTH + 1, at + 40, LENGTH)]
        dealt = {w - at: core for a, b, core in parts for w in range(a, b)}
        assert sum(b - a for a, b, _ in parts) == len(dealt)
        cores.append([dealt[w] for w in range(21)])
    assert cores[0] == cores[1]


def test_repeats_are_maximal_and_list_all_occurrences():
    rng = random.Random(9)
    for _ in range(200):
        texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(6))).encode() + b"#" + "".join(rng.choice("ab") for _ in range(rng.randrange(6))).encode()
                 for _ in range(6)]
        places = [t.index(b"#") for t in texts]
        found = {texts[m[0][0]][m[0][1]: m[0][1] + n]: {(k, s) for k, s in m}
                 for n, m in repeats.maximal_repeats(texts, places, 1)}
        all_of = defaultdict(set)
        for k, (t, p) in enumerate(zip(texts, places)):
            for a in range(p + 1):
                for b in range(p + 1, len(t) + 1):
                    all_of[t[a:b]].add((k, a))
        maximal = {w: o for w, o in all_of.items() if len(o) > 1 and not any(
            len(all_of.get(x, ())) == len(o) for c in (b"a", b"b") for x in (c + w, w + c))}
        assert found == maximal
