"""Test top-k search against brute-force pairwise scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarnhouse.llm import queries, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, row_counts

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> Counter:
    results = Counter()
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            results[
                query_id, rank, vec_id, max(min(-neg_score, 2**63 - 1), -(2**63))
            ] += 1
    return results


@pytest.mark.parametrize("largest", [1, 300, 2**28, 2**62])
def test_single_shard_search_handles_ties_and_large_components(largest):
    rng = random.Random(largest)
    for _ in range(30):
        n_vectors, n_dims, k = rng.randint(1, 200), rng.randint(1, 4), rng.randint(1, 7)
        rows = [
            (vec_id, [rng.randint(-largest, largest) for _ in range(n_dims)])
            for vec_id in range(n_vectors)
        ]
        matrix = np.array([vector for _, vector in rows])
        ids = np.arange(n_vectors)
        hits = zip(*top_k.ThresholdTopKSearch(matrix[:3], ids[:3], matrix, ids).best(k))
        assert set(hits) == {
            (query_id, vec_id, score)
            for query_id, _, vec_id, score in brute_force_top_k(rows[:3], rows, k)
        }


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    search = top_k.ThresholdTopKSearch(
        vectors[:1], np.array([0]), vectors, np.arange(len(vectors))
    )
    search.best(5)
    assert search.rows_scored < len(vectors) / 3


def test_handles_edge_case_rows_across_shards_and_blocks(frame):
    rng = random.Random(2)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.randrange(5))])
        for vec_id in range(200)
    ]
    rows += [(vec_id, [2, 2, 2, 2]) for vec_id in range(200, 300)]
    edge_case_rows = [(None, [9]), (900, None), (901, [9, None]), rows[0], rows[-1]]
    vectors = with_conflicting_columns(
        frame(rows + edge_case_rows, VECTORS_SCHEMA), "score", "shard", "block"
    )
    result = top_k.search(
        vectors.filter("vec_id % 20 = 0"), vectors, 5, shard_rows=40, block_rows=4
    )
    assert row_counts(result) == brute_force_top_k(rows[::20], rows, 5)


def test_handles_fewer_than_k_candidates_and_empty_input(frame):
    pair_df = frame([(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert row_counts(top_k.search(pair_df, pair_df, 5)) == Counter(
        [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert top_k.search(pair_df, empty_df, 5).collect() == []
    assert top_k.search(empty_df, pair_df, 5).collect() == []


def test_quantize_returns_null_for_non_finite_vectors(frame):
    vectors = [
        [0.5, -0.001],
        [],
        None,
        [None],
        [1.0, math.nan],
        [math.inf],
        [-math.inf],
    ]
    vectors_df = frame([(vector,) for vector in vectors], "v ARRAY<FLOAT>")
    result = [row[0] for row in vectors_df.select(top_k.quantize(F.col("v"))).collect()]
    assert result == [[128, -1], [], *[None] * 5]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result, queries.TOP_INNER_PRODUCTS_SQL, data_dir)
