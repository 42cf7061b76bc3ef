import numpy as np
import pytest
from pyspark.errors import PythonException

from tallybook.llm.bit_sliced_search import build_index, quantise, search
from tests.llm.support import TABLES, with_conflicting_columns
from tests.support import make_df, get_query_plan, rows

VECTORS = "vec_id bigint, vector array<bigint>"


def _brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread", [2, 40, 10**8], ids=["many ties", "usual", "wide"])
def test_multi_block_search_matches_brute_force_with_many_duplicate_vectors(
    spark, spread
):
    values = np.random.default_rng(5).integers(-spread, spread, (600, 7))
    values[::3] = values[0]
    vectors = list(zip(range(-300, 300), values.tolist()))
    index = build_index(make_df(spark, VECTORS, vectors), block_rows=150)
    result = search(index, make_df(spark, VECTORS, vectors[::10]), 20, block_queries=25)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "NestedLoop" not in get_query_plan(result)
    assert rows(result) == _brute_force_top_k(vectors, vectors[::10], 20)


def test_drops_invalid_vectors_and_searches_valid_edge_cases(spark):
    invalid_rows = [
        (1, None),
        (2, [0.5, None]),
        (3, [float("nan")]),
        (4, [float("-inf")]),
        (None, [1.0]),
    ]
    valid_rows = [
        (5, []),
        (6, [0.0, 0.0]),
        (7, [-0.001, 0.999, 2.0]),
        (8, [1.0]),
        (8, [1.0]),
    ]
    vectors = quantise(
        with_conflicting_columns(
            make_df(spark, TABLES["embeddings"], invalid_rows + valid_rows),
            "vector",
            "score",
        )
    )
    expected = [(5, []), (6, [0, 0]), (7, [-1, 63, 128]), (8, [64]), (8, [64])]
    assert rows(vectors) == expected
    vectors = with_conflicting_columns(vectors, "ids", "queries")
    assert rows(
        search(build_index(vectors, block_rows=1), vectors, 20, 1)
    ) == _brute_force_top_k(expected, expected[:4], 20)


def test_search_raises_on_score_overflow(spark):
    vectors = make_df(spark, VECTORS, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="64 bits"):
        search(build_index(vectors), vectors, 1).collect()
