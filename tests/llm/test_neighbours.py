"""Test nearest-neighbour search against brute force on synthetic vectors."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import neighbours
from tests.llm.support import with_conflicting_columns

VECTORS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def table(spark, rows):
    records = [dict(zip(VECTORS.names, row, strict=True)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, VECTORS)).repartition(3)
    )


def neighbours_by_query(result):
    by_query = defaultdict(list)
    for row in result.orderBy("query_id", "rank").collect():
        by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(by_query[row.query_id])
    return by_query


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_with_varying_norms_and_many_duplicate_vectors(
    spark, large_tables, monkeypatch, clusters
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", (50, 300))
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(clusters)
    centroids = rng.normal(size=(clusters, 15)) * (clusters > 1) * 3
    points = centroids[rng.integers(clusters, size=3000)] + rng.normal(size=(3000, 15))
    points = (
        (points * rng.uniform(0.5, 1.5, (3000, 1))).astype(np.float32).astype(float)
    )
    points[::3] = points[0] * 2
    vectors = table(spark, enumerate(points.tolist()))
    index = neighbours.build_index(vectors, sample_rows=1000)
    queries = vectors.where("vec_id % 5 = 0")
    result = neighbours.search(index, queries, k=10)

    actual, hits = neighbours_by_query(result), 0
    assert index.entries.count() == 3000
    assert sorted(actual) == list(range(0, 3000, 5))
    for query_id, rows in actual.items():
        scores = np.cumsum(points * points[query_id], axis=1)[:, -1]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:11]
            if vec_id != query_id
        ][:10]
        assert rows == sorted(
            ((vec_id, scores[vec_id]) for vec_id, _ in rows),
            key=lambda r: (-r[1], r[0]),
        )
        assert len(dict(rows).keys() - {query_id}) == 10
        hits += len(dict(rows).keys() & expected_ids)
    recall = hits / 6000
    assert recall >= 0.92
    assert neighbours.measure_recall(index, queries, result, 10) == pytest.approx(
        recall, abs=0.03
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    duplicate_id_rows = [
        (1, [1, 2, 1]),
        (1, [1, 2, 1]),
        (3, [0, 0, -1]),
        (3, [9, 9, 9]),
    ]
    rows = [*duplicate_id_rows, (2, [3]), (4, [3, 0, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 1],
        [1, math.nan, 1],
        [1, -math.inf, 1],
    ]
    vectors = table(spark, [*rows, *enumerate(invalid_vectors, 10), (None, [1, 1, 1])])
    assert neighbours_by_query(
        neighbours.search(neighbours.build_index(vectors), vectors, k=20)
    ) == {
        1: [(2, 3), (4, 3), (3, -1)],
        2: [(4, 9), (1, 3), (3, 0)],
        3: [(2, 0), (4, 0), (1, -1)],
        4: [(2, 9), (1, 3), (3, 0)],
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = table(spark, rows)
    assert neighbours.search(neighbours.build_index(vectors), vectors, k=3).isEmpty()
