"""Vector search and near duplicates against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tideway.llm import components, forest, vector_dedup

ODD = [None, [], [0.0] * 16, [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15], [None, *[1.0] * 15]]


@pytest.fixture(scope="module")
def vectors() -> list[list[float]]:
    """1,500 unrelated vectors, a large group of close ones, equal ones and small groups."""
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1500, 16))
    close = base[0] + 0.12 * rng.normal(size=(700, 16))
    small = np.repeat(base[1:60], 2, axis=0) + 0.1 * rng.normal(size=(118, 16))
    return np.concatenate([base, close, small, base[5:9]]).astype(np.float32).astype(float).tolist()


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate([*vectors, *ODD])], "vec_id long, embedding array<float>, code string")


def test_links_and_groups_equal_brute_force(spark, vectors):
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    group = np.arange(len(unit))
    while not (least := np.minimum(group, np.where(close, group, len(group)).min(axis=1))).tolist() == group.tolist():
        group = least
    rows = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table(spark, vectors)).collect()}
    assert len(rows) == len(vectors) + len(ODD)
    for k in range(len(vectors)):
        assert (rows[k].n_links, rows[k].component_id, rows[k].kept) == (close[k].sum(), group[k], group[k] == k)
    assert all(rows[k].n_links == 0 and rows[k].kept for k in range(len(vectors), len(rows)))


def test_pairs_inside_a_crowd_just_below_the_threshold_are_found(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    centre /= np.linalg.norm(centre)

    def around(n):
        own = rng.normal(size=(n, 64))
        own -= np.outer(own @ centre, centre)
        return own / np.linalg.norm(own, axis=1, keepdims=True)

    crowd = around(12_000)
    partner = around(400)
    partner -= (partner * crowd[:400]).sum(axis=1, keepdims=True) * crowd[:400]
    partner = 0.52 * crowd[:400] + np.sqrt(1 - 0.52 ** 2) * partner / np.linalg.norm(partner, axis=1, keepdims=True)
    base = np.sqrt(0.9) * centre + np.sqrt(0.1) * np.concatenate([crowd, partner])
    close = base @ base.T >= 0.95
    want = {k: int(n) - 1 for k, n in enumerate(close.sum(axis=1)) if n > 1}
    docs = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(base)), "embedding": base.tolist()}))
    got = vector_dedup.near_duplicate_vectors(docs).where("n_links > 0").collect()
    assert len(want) >= 800 and {r.vec_id: r.n_links for r in got} == want


def test_search_finds_nearly_all_nearest(spark, vectors):
    rows = forest.search(table(spark, vectors), F.col("vec_id") % 20 == 0).collect()
    base = np.array(vectors)
    hits = total = 0
    for query in range(0, len(vectors), 20):
        own = sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        scores = base @ base[query]
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 and r.vec_id != query for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        best = sorted((k for k in range(len(base)) if k != query), key=lambda k: (-scores[k], k))[:20]
        hits += len({r.vec_id for r in own} & set(best))
        total += 20
    assert hits >= 0.9 * total


def test_few_or_no_rows(spark, vectors):
    few = table(spark, vectors[:3])
    assert forest.search(few, F.col("vec_id") == 0).count() == 2
    assert forest.search(few.limit(0), F.col("vec_id") == 0).count() == 0
    assert vector_dedup.near_duplicate_vectors(few.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [10, 25])
def test_small_tables_give_all_neighbours_asked_for(spark, vectors, rows):
    found = forest.search(table(spark, vectors[:rows]), F.lit(True)).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(20, rows - 1)] * rows


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(1, 400)] + [(900, 901), (901, 900), (5, 5), (None, 3)]
    got = {r.id: r.component_id for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 401)}, 900: 900, 901: 900}
