"""Exact top-k inner product search over shards, each indexed by a ball tree."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fleetrisk.llm.ball_tree import LEAF_ROWS, NO_SCORE, BallTreeNode, TopKSearch
from fleetrisk.llm.rows import materialize_with_row_ids
from fleetrisk.operators.ranking import get_top_n_rows
from fleetrisk.scratch import materialize
from fleetrisk.sources.literals import create_local_dataframe

_HITS_SCHEMA = "row_id bigint, query_id bigint, vec_id bigint, score bigint"
_WAVE_GROWTH = 8
_MAX_TASKS = 100_000


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x) so scores are exact. Null or non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller ``vec_id``.

    Candidates are hash-partitioned into shards of about ``shard_rows`` rows, and a task handles one shard and about
    ``block_rows`` queries. Each query searches one shard first, then the rest in geometrically growing rounds. Its
    current kth score is used to prune ball tree nodes, so a whole round returns only a small multiple of ``k`` hits.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately, and duplicate queries each get their own results. If either input is
    empty, so is the result. Raises an error if vectors are large enough that a score could overflow 64 bits.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and the numbers of rows must be positive")
    queries = _materialize_valid_vectors(queries)
    candidates = _materialize_valid_vectors(candidates)
    num_queries = queries.count()
    num_shards = _partition_count(candidates.count(), shard_rows)
    candidates = candidates.withColumn("shard", _assign_partition("shard", num_shards))
    queries = queries.withColumn("home", _assign_partition("shard", num_shards))

    top_k = create_local_dataframe(
        queries.sparkSession, [], f"{_HITS_SCHEMA}, place int"
    )
    shards_searched = 0
    while shards_searched < num_shards:
        shard_offsets = range(
            shards_searched, min(max(1, shards_searched * _WAVE_GROWTH), num_shards)
        )
        thresholds = top_k.filter(F.col("place") == k).select(
            "row_id", F.struct("score", "vec_id").alias("floor")
        )
        probes = queries.join(thresholds, "row_id", "left").withColumn(
            "step", _explode_range(shard_offsets)
        )
        probes = probes.withColumn(
            "shard", (F.col("home") + F.col("step")) % num_shards
        )
        hits = _search(
            probes,
            candidates,
            num_shards,
            _partition_count(num_queries * len(shard_offsets), num_shards * block_rows),
            k,
            leaf_rows,
        )
        top_k = materialize(
            get_top_n_rows(
                top_k.drop("place").union(hits),
                [F.desc("score"), "vec_id"],
                k,
                ["row_id"],
            )
        )
        shards_searched = shard_offsets.stop
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _materialize_valid_vectors(table: DataFrame) -> DataFrame:
    vectors = table.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return materialize_with_row_ids(
        vectors.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
    )


def _partition_count(num_rows: int, rows_per_partition: int) -> int:
    return max(1, math.ceil(num_rows / rows_per_partition))


def _assign_partition(salt: str, num_partitions: int) -> Column:
    """Hash-partition by row id rather than by value, so duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64(F.lit(salt), "row_id"), F.lit(num_partitions)).cast("int")


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    num_shards: int,
    num_blocks: int,
    k: int,
    leaf_rows: int,
) -> DataFrame:
    """Search each query's ``shard`` for hits that beat its ``floor`` threshold, cogrouped by shard and query block."""

    def search_group(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = (
            _search_shard(block, shard, k, leaf_rows)
            if len(block) and len(shard)
            else [[]] * 4
        )
        return pa.table(
            [pa.array(column, pa.int64()) for column in columns],
            ["row_id", "query_id", "vec_id", "score"],
        )

    def group_by_shard_block(table: DataFrame, block: Column) -> GroupedData:
        # Groups are compute-heavy for their size, so set the partition count explicitly to prevent coalescing by size.
        num_tasks = min(num_shards * num_blocks, _MAX_TASKS)
        return (
            table.withColumn("block", block)
            .repartition(num_tasks, "shard", "block")
            .groupBy("shard", "block")
        )

    cogrouped = group_by_shard_block(
        queries, _assign_partition("block", num_blocks)
    ).cogroup(group_by_shard_block(candidates, _explode_range(range(num_blocks))))
    return cogrouped.applyInArrow(search_group, _HITS_SCHEMA)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, leaf_rows: int
) -> list[np.ndarray]:
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    thresholds = [
        pc.struct_field(block["floor"], name).fill_null(NO_SCORE).to_numpy()
        for name in ("score", "vec_id")
    ]
    search = TopKSearch(
        block["vec_id"].to_numpy(), _to_matrix(block["vector"], dim), k, *thresholds
    )
    search.run(
        BallTreeNode(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_rows
        )
    )
    rows = np.nonzero(search.found)[0]
    hit_mask = search.found
    return [
        block["row_id"].to_numpy()[rows],
        search.query_ids[rows],
        search.ids[hit_mask],
        search.scores[hit_mask],
    ]


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
