"""Recall of the graph search against brute force, and its odd vectors."""

from __future__ import annotations

import numpy as np

from loglens.llm import neighbours


def test_nearest_of_odd_vectors(spark):
    chance = np.random.default_rng(7)
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(chance.normal(size=(900, 12)))}
    for copy in range(900, 960):  # many equal vectors, a query among them
        vectors[copy] = vectors[3]
    out = {2000: None, 2001: [0.0] * 12, 2002: [float("nan")] * 12, 2003: [None] * 12, 2004: [1.0] * 5, 2010: [float("inf")] * 12}
    rows = [(i, v, 0) for i, v in {**vectors, **out}.items()] + [(3, vectors[3], 1), (None, vectors[4], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, node int").repartition(4)
    found = {}
    for row in sorted(neighbours.nearest_vectors(df, lambda i: i % 10 == 0).collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    queries = [i for i in vectors if i % 10 == 0]
    assert sorted(found) == queries

    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    hits = 0
    for query in queries:
        exact = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        exact[query] = np.inf
        best = ids[np.lexsort((ids, exact))[:10]].tolist()
        hits += len(set(best) & {i for i, _ in found[query]})
        assert all(abs(exact[i] - score) < 1e-9 for i, score in found[query])
    assert hits >= 0.95 * 10 * len(queries)
    assert [i for i, _ in found[910]] == [3, *range(900, 909)]  # ties go to the smaller id


def test_a_huge_component_and_near_copies_blur_nothing(spark):
    chance = np.random.default_rng(11)
    apart = chance.normal(size=(200, 12))
    close = apart[0] + chance.normal(size=(200, 12)) * 1e-5
    matrix = np.concatenate([apart, close, [[1e8] + [0.5] * 11]]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<float>")
    found = {}
    for row in neighbours.nearest_vectors(df, lambda i: i % 10 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert sorted(found) == list(range(0, 401, 10))
    exact = np.sqrt(((matrix[:, None].astype(np.float64) - matrix) ** 2).sum(2))
    np.fill_diagonal(exact, np.inf)
    for part in (range(0, 200, 10), range(200, 400, 10)):
        hits = sum(len(found[i] & set(np.argsort(exact[i])[:10].tolist())) for i in part)
        assert hits >= 0.95 * 10 * len(part)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in (0, 1, 5)], "vec_id bigint, embedding array<float>")
    found = sorted(tuple(r) for r in neighbours.nearest_vectors(df, lambda i: i == 0).collect())
    assert found == [(0, 1, 1, 1.0), (0, 2, 5, 5.0)]
    assert neighbours.nearest_vectors(df.limit(0), lambda i: i == 0).count() == 0
    assert neighbours.nearest_vectors(df.limit(1), lambda i: i == 0).count() == 0


def test_every_query_gets_its_own_number(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rows = neighbours._number(spark.range(1000).withColumnRenamed("id", "node")).collect()
    assert len({r.query for r in rows}) == len({r.node for r in rows}) == 1000


def test_queries_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    monkeypatch.setattr(neighbours, "_PIECE", 100)
    matrix = np.random.default_rng(5).normal(size=(500, 8)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id bigint, embedding array<float>")
    found = {}
    for row in neighbours.nearest_vectors(df, lambda i: i % 2 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    exact = np.sqrt(((matrix[:, None].astype(np.float64) - matrix) ** 2).sum(2))
    np.fill_diagonal(exact, np.inf)
    assert sorted(found) == list(range(0, 500, 2))
    assert sum(len(found[i] & set(np.argsort(exact[i])[:10].tolist())) for i in found) >= 0.95 * 10 * len(found)
