import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.llm import pigeonhole
from fleetrisk.llm.components import connected_components
from fleetrisk.llm.simhash import drop_near_duplicates, near_duplicate_groups
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_prose, create_texts_df
from tests.support import sorted_rows


def make_clustered_fingerprints(seed):
    """Generate signed fingerprints: random close pairs, a dense cluster, and a large group sharing 50 bits."""
    rng = random.Random(seed)

    def flip_bits(fingerprint, num_bits, positions=range(64)):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centers = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = [
        *centers,
        *(flip_bits(center, rng.randint(1, 5)) for center in centers),
        0,
        1 << 63,
        2**64 - 1,
    ]
    fingerprints += [flip_bits(centers[0], rng.randint(1, 3)) for _ in range(250)]
    fingerprints += [
        flip_bits(centers[1], rng.randint(3, 9), range(50, 64)) for _ in range(250)
    ]
    return {value - 2**64 * (value >> 63) for value in fingerprints}


def test_groups_match_brute_force(spark, sample_documents):
    words = generate_prose(600).split()
    edited_texts = [
        " ".join(["changed"] * num_edits + words[num_edits:]) for num_edits in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        generate_prose(600).upper(),
        "a b c d " * 40_000,
    ]
    texts += [row["text"] for row in sample_documents[:120]]
    fingerprints = [brute_force.simhash(text) for text in texts]
    edges = [
        (a, b)
        for a, b in product(range(len(texts)), repeat=2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = brute_force.smallest_reachable(range(len(texts)), edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in component_ids.items()
    )
    actual = sorted_rows(near_duplicate_groups(create_texts_df(spark, texts)))
    assert [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ] == [(d, fingerprints[d], component_ids[d]) for d in component_ids]


@pytest.mark.parametrize(("distance", "parts"), [(0, None), (2, None), (2, 2), (4, 4)])
def test_finds_all_hamming_pairs_regardless_of_bucket_splits(
    spark, distance, parts, monkeypatch
):
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 0.5)
    fingerprints = make_clustered_fingerprints(distance)
    df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual = (
        pigeonhole.find_hamming_pairs(df, distance, parts, cell_rows=20)
        .toArrow()
        .to_pydict()
    )
    assert set(zip(*actual.values())) == brute_force.find_close_pairs(
        fingerprints, distance
    )


def test_radii_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(3, 4, 200)).cumsum(axis=1)
    radii = pigeonhole.allocate_radii(list(costs), 3)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 3), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for row in range(200):
        total_costs = {
            allocation: sum(
                costs[part, radius + 1, row] for part, radius in enumerate(allocation)
            )
            for allocation in valid_allocations
        }
        assert tuple(radii[:, row]) == min(total_costs, key=total_costs.get)


def test_skips_hot_bucket_by_increasing_another_partition_radius():
    empty = np.array([], np.int64)
    parts = [
        pigeonhole.BitPartition(0xFFFF << shift, 1.0, empty, empty)
        for shift in (16, 32)
    ]
    parts.insert(
        0, pigeonhole.BitPartition(0xFFFF, 1.0, np.array([7]), np.array([10**6]))
    )
    hot_radii, normal_radii = pigeonhole.allocate_radii(
        [part.costs(np.array([7, 8]), 2) for part in parts], 2
    ).T.tolist()
    assert (
        hot_radii[0] == -1
        and sorted(hot_radii) == [-1, 0, 1]
        and normal_radii == [0, 0, 0]
    )


def test_correlated_bits_share_a_partition():
    same_group = np.equal.outer(np.arange(64) % 4, np.arange(64) % 4)
    masks = pigeonhole.group_correlated_bits(same_group * 0.8, 4)
    assert sorted(mask % 2**64 for mask in masks) == [
        0x1111111111111111 << shift for shift in range(4)
    ]


def test_connected_components_handles_chains_and_stars_across_partitions(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    nodes = rng.sample(range(-5000, 5000), 1200)
    edges = [
        *pairwise(nodes[:300]),
        *pairwise(sorted(nodes[300:600])),
        *((nodes[600], node) for node in nodes[600:]),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=400
    )
    component_ids = brute_force.smallest_reachable(nodes, edges)
    assert sorted_rows(components_df) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_prose(100, seed) for seed in range(3))
    rows = [
        (None, text_a, "a"),
        (9, text_a, "b"),
        (4, text_a.upper(), "c"),
        (4, text_a.upper(), "c"),
        (4, text_b, None),
    ]
    rows += [(None, text_c, "d"), (None, text_c, "d"), (6, None, "e"), (7, "", "f")]
    deduplicated_df = drop_near_duplicates(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, fingerprint string"
        )
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(
        [rows[2], rows[4], rows[5], rows[7]]
    )


def test_duplicates_with_same_id_are_labelled_without_partition_skew(
    spark, as_on_a_cluster
):
    duplicates_df = spark.range(4000).selectExpr(
        "5L AS doc_id", "'one and the same text' AS text"
    )
    groups_pdf = (
        near_duplicate_groups(duplicates_df)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        groups_pdf.component_id.tolist() == [5] * 4000
        and groups_pdf.task.value_counts().max() < 4000 / 3
    )
