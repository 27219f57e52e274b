"""Near-duplicate groups and nearest neighbours against brute force on small made-up rows."""

from __future__ import annotations

import numpy as np

from loadprism.llm.posting_index import nearest_neighbours
from loadprism.llm.weighted_minhash import near_duplicate_groups


def test_near_duplicates(spark):
    draw = np.random.default_rng(1)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 5000, 300)) for _ in range(30)]
    near = [t + " changed ending" for t in texts[:10]]
    texts = [*texts, *near, texts[3], None, "", "two words", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = dict(near_duplicate_groups(docs).collect())
    expected = {**{i: i for i in range(30)}, **{30 + i: i for i in range(10)}, 40: 3, 41: 41, 42: 42, 43: 43, 44: 43}
    assert groups == expected
    assert near_duplicate_groups(docs.filter("false")).count() == 0


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(8, 16))
    vectors = centres[draw.integers(0, 8, 1500)] + 0.4 * draw.normal(size=(1500, 16))
    vectors[7] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 16), (2060, [float("nan")] * 16), (2080, [None] * 16), (2100, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id % 20 = 0").collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], [scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 75 and len(found) == 20 * 75
    few = nearest_neighbours(table.filter("vec_id < 4 or vec_id >= 2000"), "vec_id % 20 = 0").collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert nearest_neighbours(table.filter("false"), "vec_id % 20 = 0").count() == 0


def test_long_lists_are_dealt_to_several_tasks(spark, monkeypatch):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(700, 8))
    vectors[:250] = vectors[0]  # a very common vector
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = nearest_neighbours(table, "vec_id % 5 = 0").collect()
    monkeypatch.setattr("loadprism.llm.posting_index.SHARD", 40)
    assert sorted(nearest_neighbours(table, "vec_id % 5 = 0").collect()) == sorted(whole)
