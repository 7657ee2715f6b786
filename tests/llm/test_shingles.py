"""Near-duplicate documents against all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

from tideway.llm import shingles


def made_up_texts() -> list[str | None]:
    """Copies with edits, a large family, a passage that unlike documents share, and odd texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts: list[str | None] = [None, "", " \t\n", "one two", "One  TWO", "one two three four five", " ", "É é É é É é", "é é é é é é"]
    passage = [word() for _ in range(60)]
    texts += [" ".join([*(word() for _ in range(n)), *passage]) for n in range(0, 60, 2)]
    for copies in (2, 3, 5, 8, 250):
        base = [word() for _ in range(rng.randrange(30, 120))]
        for _ in range(copies):
            own = base[:]
            for _ in range(rng.randrange(0, 4)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    return [*texts, "z " * 5000, "z " * 20, *texts[20:24]]


def test_groups_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = []
    for text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, mark int").repartition(5)
    rows = {r.doc_id: r for r in shingles.near_duplicate_documents(docs).collect()}
    assert len(rows) == len(texts)
    for k in range(len(texts)):
        assert (rows[k].n_shingles, rows[k].component_id) == (len(sets[k]), group[k]), texts[k]
    assert shingles.near_duplicate_documents(docs.limit(0)).count() == 0
