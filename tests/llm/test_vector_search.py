import math

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fleetrisk.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from fleetrisk.llm.vector_search import quantize, top_inner_products
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm import brute_force
from tests.support import sorted_rows


def run_search(spark, queries, candidates, k, **options):
    input_dfs = (
        create_local_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")
        for rows in (queries, candidates)
    )
    return sorted_rows(top_inner_products(*input_dfs, k, **options))


def make_initial_search(ids, vectors, k):
    return TopKSearch(
        ids, vectors, k, np.full(len(ids), NO_SCORE), np.full(len(ids), NO_SCORE)
    )


@pytest.mark.parametrize("spread", [1, 200])
def test_search_across_shards_and_blocks_matches_brute_force(spark, spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (600, 4))
    vectors[::3], vectors[20] = vectors[0], 0
    rows = [(i - 100, vector) for i, vector in enumerate(vectors.tolist())]
    actual = run_search(
        spark, rows[::10], rows, 5, shard_rows=60, block_rows=25, leaf_rows=8
    )
    assert actual == brute_force.top_inner_products(rows[::10], rows, 5)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, [5]),
        (3, []),
        (4, [-1, -1, 7]),
        (2, [5]),
        (1, [0, 1]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    assert run_search(
        spark, rows, rows, 9, shard_rows=2
    ) == brute_force.top_inner_products(valid_rows, valid_rows, 9)
    assert (
        run_search(spark, rows, [], 3)
        == run_search(spark, [], rows, 3)
        == run_search(spark, rows[:1], rows[:1], 3)
        == []
    )


def test_large_scores_are_exact_or_raise_on_overflow(spark):
    rows = [(i, [2**30 + i, 2**30 - i]) for i in range(6)]
    assert run_search(
        spark, rows, rows, 3, leaf_rows=2
    ) == brute_force.top_inner_products(rows, rows, 3)
    with pytest.raises(PythonException, match="64 bits"):
        run_search(spark, [(1, [2**40])], [(2, [2**40])], 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector_df = create_local_dataframe(
        spark, [([0.5, -0.001, 0.003, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert vector_df.select(quantize(F.col("v"))).first()[0] == [
        128,
        -1,
        0,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_clustered_data_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (40, 8))[
        rng.integers(40, size=8000)
    ] + rng.integers(-20, 20, (8000, 8))
    ids = np.arange(8000)
    tree = BallTreeNode(ids, vectors, 32)
    baseline_search = make_initial_search(ids[:50], vectors[:50], 5)
    baseline_search.run(tree)
    thresholded_search = TopKSearch(
        ids[:50], vectors[:50], 5, baseline_search.scores[:, 0] * 21 // 20, ids[:50]
    )
    thresholded_search.run(tree)
    assert (
        thresholded_search.scored < baseline_search.scored < 0.25 * 50 * 8000
        and not thresholded_search.found.any()
    )


def test_duplicate_vectors_are_pruned_by_id():
    ids = np.arange(4096)
    vectors = np.ones((4096, 3), np.int64)
    search = make_initial_search(ids[-1:], vectors[-1:], 5)
    search.run(BallTreeNode(ids, vectors, 16))
    assert search.ids.tolist() == [[0, 1, 2, 3, 4]] and search.scored == 16
