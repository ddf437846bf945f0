import numpy as np
import pytest

from lendmart.llm.neighbours import nearest_neighbours

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def dot_product(a: list[float], b: list[float]) -> float:
        return float(np.cumsum([x * y for x, y in zip(a, b)])[-1])

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-dot_product(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("element, k", [("float", 7), ("double", 1000)])
def test_neighbours_match_brute_force(spark, element, k):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(400, 12)) * 10.0 ** rng.integers(-2, 2, (400, 1))
    matrix[100:230] = matrix[5] * 50
    matrix[230:300] = matrix[10] * 80 + rng.normal(size=(70, 12)) * 1e-4
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors |= {400: [3.0], 405: [2.0**100] * 14}
    rows = [
        *vectors.items(),
        *enumerate(INVALID_VECTORS, 500),
        (None, [9.0]),
        (400, [1.0]),
        (400, [3.0]),
    ]
    embeddings_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element}>"
    ).coalesce(2)
    embeddings_df = embeddings_df.selectExpr(
        "*", "1 AS score", "2 AS block", "3 AS row", "4 AS count"
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, k, block_values=800
    )
    query_ids = [i for i in vectors if i % 5 == 0]
    assert sorted(map(tuple, result_df.collect())) == brute_force(vectors, query_ids, k)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest_neighbours(embeddings_df, embeddings_df).collect() == []
