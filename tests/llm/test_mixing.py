import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetrisk.llm import mixing
from fleetrisk.llm.mixing import MixSettings, cycled_weights, mix_sources
from fleetrisk.llm.shuffling import add_cumulative_offsets, permute, salt_duplicate_rows
from fleetrisk.sources.literals import create_local_dataframe
from tests.llm import brute_force
from tests.support import get_physical_plan, sorted_rows

SETTINGS = MixSettings(block_words=16, shard_blocks=20)
WEIGHTS = {
    "big": 1.0,
    "middle": 2.0,
    "small": 3.0,
    "tiny": 9.0,
    None: 1.0,
    "blank": 2.0,
    "unwanted": 0.0,
}


@pytest.fixture(scope="module")
def rows():
    """Return documents heavily skewed by source. Each word encodes its document ID and position."""
    rng = random.Random(3)
    sources = (
        ["big"] * 300
        + ["middle"] * 60
        + ["small"] * 25
        + ["tiny", "unwanted", "unlisted"]
        + [None] * 30
    )
    rows = [
        (n, source, " ".join(f"{n}.{pos}" for pos in range(rng.randint(1, 70))))
        for n, source in enumerate(sources)
    ]
    return [*rows, (900, "big", None), (901, "blank", " \n")]


def run_mix_sources(spark, rows, settings=SETTINGS, partitions=3):
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    ).repartition(partitions)
    return mix_sources(
        docs_df,
        create_local_dataframe(spark, WEIGHTS.items(), "source string, weight double"),
        settings,
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return run_mix_sources(spark, rows)


@pytest.fixture(scope="module")
def usage(mix):
    return {row.doc_id: row for row in mix.usage().collect()}


@pytest.fixture(scope="module")
def blocks(mix):
    return sorted(
        mix.blocks().collect(), key=lambda block: (block.shard, block.position)
    )


def test_each_source_meets_target_word_count(rows, usage):
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, source, text in rows:
        assert (
            usage[doc_id].size == len(brute_force.words(text))
            and usage[doc_id].taken <= 3 * usage[doc_id].size
        )
        source_sizes[source] += usage[doc_id].size
        sampled_words[source] += usage[doc_id].taken
    targets = brute_force.compute_mix_targets(source_sizes, WEIGHTS)
    assert (
        targets["tiny"] == 3 * source_sizes["tiny"]
        and targets["small"] == 3 * source_sizes["small"]
    )
    assert {row.source: row.source_size for row in usage.values()} == source_sizes
    assert {row.source: row.target for row in usage.values()} == pytest.approx(targets)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix, usage, blocks):
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    words_per_doc = Counter(
        int(word.split(".")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == {
        doc_id: row.taken for doc_id, row in usage.items() if row.taken
    }
    for source in ("big", "middle", None):
        texts = [row.text for row in usage.values() if row.source == source]
        frequencies = [
            block_word_counts[word]
            for text in texts
            for word in brute_force.words(text)
        ]
        assert max(frequencies) - min(frequencies) <= 1


def test_blocks_are_full_and_sources_are_randomly_distributed_across_shards(blocks):
    assert [(block.shard, block.position) for block in blocks] == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert max(len(block.words) for block in blocks) == 16
    assert (
        max(Counter(block.source for block in blocks if len(block.words) < 16).values())
        <= 3
    )
    for block in blocks:
        positions = [tuple(map(int, word.split("."))) for word in block.words]
        assert all(
            curr == (prev[0], prev[1] + 1) or curr[1] == 0
            for prev, curr in zip(positions, positions[1:])
        )
    is_middle = [block.source == "middle" for block in blocks]
    share = sum(is_middle) / len(is_middle)
    shard_counts = [
        sum(is_middle[i : i + 20]) for i in range(0, len(is_middle) - 19, 20)
    ]
    assert statistics.variance(shard_counts) == pytest.approx(
        20 * share * (1 - share), rel=0.6
    )


def test_mix_depends_only_on_rows_and_seed(
    spark, rows, usage, blocks, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    rerun_mix = run_mix_sources(spark, rows[::-1], partitions=7)
    assert {row.doc_id: row for row in rerun_mix.usage().collect()} == usage
    assert (
        sorted(
            rerun_mix.blocks().collect(),
            key=lambda block: (block.shard, block.position),
        )
        == blocks
    )
    reseeded_mix = run_mix_sources(
        spark, rows, MixSettings(block_words=16, shard_blocks=20, seed=1)
    )
    assert {row.doc_id: row for row in reseeded_mix.usage().collect()} != usage


def test_whole_documents_preserve_text_and_duplicates_count_separately(spark):
    row = (1, "big", "  two\tlines\nof text ")
    assert (
        sorted_rows(
            run_mix_sources(spark, [row, row], MixSettings(share=10)).documents()
        )
        == [row] * 6
    )


def test_long_text_is_split_into_blocks_without_loss_or_duplication(spark):
    blocks = (
        run_mix_sources(spark, [(1, "big", " ".join(map(str, range(320_000))))])
        .blocks()
        .toArrow()["words"]
        .to_pylist()
    )
    expected = [list(range(start, start + 16)) for start in range(0, 320_000, 16)]
    assert sorted(list(map(int, words)) for words in blocks) == expected


def test_windows_partitioned_by_source_only_process_range_totals(mix):
    order_columns = re.findall(
        r"windowspecdefinition\(source#\d+, (\w+)#\w+ ASC",
        get_physical_plan(mix.pieces),
    )
    assert set(order_columns) == {"_range"}


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs_df = create_local_dataframe(
        spark,
        [(name,) for name in ("b", None, "😀", "￿", "B", "b", "")],
        "source string",
    )
    assert dict(cycled_weights(docs_df).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "￿": 1,
        "😀": 2,
        None: 3,
    }


def test_permutations_are_bijective_for_any_count_and_differ_by_key(spark):
    sizes_df = spark.range(2).select(
        F.col("id").alias("key"), F.explode(F.lit([1, 2, 7, 64, 1000])).alias("count")
    )
    indices_df = sizes_df.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    permuted_pdf = indices_df.withColumn(
        "image", permute(F.col("index"), F.col("count"), F.col("key"))
    ).toPandas()
    assert all(
        sorted(group.image) == list(range(count))
        for (_, count), group in permuted_pdf.groupby(["key", "count"])
    )
    pivoted_pdf = (
        permuted_pdf[permuted_pdf["count"] == 1000]
        .pivot(index="index", columns="key", values="image")
        .reset_index()
    )
    assert (pivoted_pdf.corr().abs().to_numpy() > 0.15).sum() == 3


def test_cumulative_offsets_spread_hot_key_across_partitions(spark, as_on_a_cluster):
    df = spark.range(4000).selectExpr(
        "'hot' AS source", "xxhash64(id) AS order", "2 AS size"
    )
    offsets_pdf = (
        add_cumulative_offsets(df, "size", ["source"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert offsets_pdf.sort_values("order").start.tolist() == list(range(0, 8000, 2))
    assert offsets_pdf.task.value_counts().max() < 4000 / 3


def test_salting_spreads_duplicates_across_partitions_regardless_of_row_ids(
    spark, as_on_a_cluster
):
    def create_salted_df(first_id):
        order_expr = "if(id < 3000, 7, xxhash64(id)) AS order"
        return salt_duplicate_rows(
            spark.range(4000).selectExpr(
                f"id + {first_id} AS row_id", order_expr, "2 AS size"
            )
        )

    offsets_pdf = (
        add_cumulative_offsets(create_salted_df(0), "size")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(offsets_pdf.row_id) == list(range(4000)) and offsets_pdf.order.is_unique
    )
    assert offsets_pdf.task.value_counts().max() < 4000 / 3
    assert set(create_salted_df(10**9).toPandas().order) == set(offsets_pdf.order)
    assert create_salted_df(0).where("order = xxhash64(row_id)").count() == 1000


def test_duplicate_rows_do_not_fill_entire_blocks(spark):
    rows = [(1, None, "copy")] * 160 + [
        (doc_id, None, f"word{doc_id}") for doc_id in range(2, 322)
    ]
    blocks_df, rerun_df = (
        run_mix_sources(spark, rows, partitions=count)
        .blocks()
        .orderBy("shard", "position")
        for count in (1, 5)
    )
    duplicate_counts = [
        words.count("copy") for words in blocks_df.toArrow()["words"].to_pylist()
    ]
    assert (
        sum(duplicate_counts) == 160
        and max(duplicate_counts) < 16
        and blocks_df.collect() == rerun_df.collect()
    )
