import math

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import neighbours
from carestrata.llm.neighbours import build_lsh_forest, search
from tests.llm.corpora import add_conflicting_columns
from tests.support import to_sorted_tuples


def embeddings(spark, rows):
    ids, vectors = zip(*rows) if (rows := list(rows)) else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("length_spread", [0, 0.5])
def test_search_reaches_90_percent_recall_with_exact_scores(
    spark, monkeypatch, length_spread
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 150)
    rng = np.random.default_rng(11)
    points = (
        rng.normal(size=(4000, 48)) * rng.lognormal(0, length_spread, (4000, 1))
    ).astype(np.float32)
    vectors = embeddings(spark, enumerate(points))
    results = to_sorted_tuples(
        search(build_lsh_forest(vectors), vectors.filter("vec_id % 10 = 0"))
    )

    dot_products = points.astype(np.float64) @ points.astype(np.float64).T
    np.fill_diagonal(dot_products, -math.inf)
    top_k_cutoffs = np.sort(dot_products[::10], axis=1)[:, -20]
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 4000, 10) for rank in range(1, 21)
    ]
    assert all(
        score == pytest.approx(dot_products[query_id, vec_id], 1e-12)
        for query_id, _, vec_id, score in results
    )
    assert (
        0.9
        <= np.mean(
            [
                dot_products[query_id, vec_id] >= top_k_cutoffs[query_id // 10]
                for query_id, _, vec_id, _ in results
            ]
        )
        < 1
    )


def test_search_breaks_ties_by_lowest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *((vec_id, [0.3, 0.7]) for vec_id in range(10, 400)),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (10, [0.3, 0.7]),
        (11, [5.0, 5.0]),
        (500, [1.0, 0.0, 0.0]),
        (501, [-2.0, 0.0, 0.0]),
        (502, [1.0]),
    ]
    vectors = add_conflicting_columns(embeddings(spark, rows))
    queries = vectors.filter("vec_id IS NULL OR vec_id <= 10 OR vec_id IN (500, 502)")
    results = to_sorted_tuples(
        search(build_lsh_forest(vectors), queries, neighbours=3),
        "query_id",
        "rank",
        "vec_id",
    )
    assert results == [(10, 1, 11), (10, 2, 12), (10, 3, 13), (500, 1, 501)]


def test_empty_forest_returns_no_results(spark):
    forest = build_lsh_forest(embeddings(spark, []))
    for queries in ([(1, [1.0])], []):
        assert to_sorted_tuples(search(forest, embeddings(spark, queries))) == []
