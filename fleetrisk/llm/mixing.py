"""Weighted source mixing in fixed-length blocks, using only built-in expressions.

Each source's documents are concatenated in pseudorandom order and split into blocks. The number of blocks per source
is sampled for each output shard, each pass over a source uses a new permutation of its block numbers, and a join on
the block number retrieves the words. Blocks are planned as word ranges, so text is shuffled only once, and only for
outputs that include it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.rows import (
    pack_row,
    row_digest,
    materialize_with_row_ids,
    unpack_row,
)
from fleetrisk.llm.shuffling import (
    add_cumulative_offsets,
    permute,
    integer_divide,
    salt_duplicate_rows,
)
from fleetrisk.llm.spans import let, slice_inclusive
from fleetrisk.operators.joins import salted_join
from fleetrisk.operators.ranking import add_global_row_number
from fleetrisk.scratch import materialize

WORD = r"[^\x20\x09-\x0D]++"
WORD_WITH_SPACE = WORD + r"[\x20\x09-\x0D]*+"

MAX_BROADCAST_SOURCES = 100_000

_TICKETS_PER_ROW = 1024
_BLOCKS_PER_TASK = 10_000
_MAX_TASKS = 20_000


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. ``share`` is the ratio of output to input words; ``max_passes`` caps the passes per source."""

    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_passes, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"share must not be negative, and passes and lengths must be positive: {self}"
            )


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. ``pieces`` maps word ranges of stored rows to offsets in output blocks."""

    stored: DataFrame
    sources: DataFrame
    pieces: DataFrame
    text: str

    def usage(self) -> DataFrame:
        """Return each input row with its ``size``, its source's ``source_size`` and ``target``, and words ``taken``."""
        if self.sources.count() <= MAX_BROADCAST_SOURCES:
            rows = self.stored.join(F.broadcast(self.sources), "source")
        else:
            rows = salted_join(self.stored, self.sources, ["source"], "row_id")
        row_usage = self.pieces.groupBy("row_id").agg(F.sum("length").alias("taken"))
        metrics = {name: F.col(name) for name in ("size", "source_size", "target")}
        return unpack_row(
            rows.join(row_usage, "row_id", "left"),
            **metrics,
            taken=F.coalesce("taken", F.lit(0)),
        )

    def documents(self) -> DataFrame:
        """Return each document once per pass that samples it, keeping only the sampled part of its text."""
        ranges = F.sort_array(F.collect_list(F.struct("first", "length")))
        by_pass = self.pieces.repartition("row_id").groupBy("row_id", "pass")
        sampled = self.stored.join(
            by_pass.agg(ranges.alias("ranges"), F.sum("length").alias("taken")),
            "row_id",
        )

        def concat_ranges(words: Column) -> Column:
            return F.concat_ws(
                "",
                F.flatten(
                    F.transform(
                        "ranges", lambda word_range: _slice_words(words, word_range)
                    )
                ),
            )

        text = F.col("row")[self.text]
        excerpt = let(
            F.regexp_extract_all(text, F.lit(WORD_WITH_SPACE), 0), concat_ranges
        )
        return unpack_row(
            sampled,
            **{
                self.text: F.when(F.col("taken") == F.col("size"), text).otherwise(
                    excerpt
                )
            },
        )

    def blocks(self) -> DataFrame:
        """Return the output blocks: ``shard``, ``position`` within the shard, ``source`` and ``words``.

        A block can be partial only if it ends a pass over its source or completes the source's target.
        """
        placements = F.collect_list(
            F.struct("shard", "position", "offset", "first", "length")
        ).alias("uses")
        sampled = self.stored.join(
            self.pieces.groupBy("row_id").agg(placements), "row_id"
        )

        def build_piece(words: Column, span: Column) -> Column:
            piece = F.struct(span.offset, _slice_words(words, span).alias("words"))
            return F.struct(
                span.shard.alias("shard"),
                span.position.alias("position"),
                piece.alias("piece"),
            )

        all_words = F.regexp_extract_all(F.col("row")[self.text], F.lit(WORD), 0)
        row_pieces = let(
            all_words,
            lambda words: F.transform("uses", lambda span: build_piece(words, span)),
        )
        pieces = sampled.select(
            F.col("source.name").alias("source"), F.inline(row_pieces)
        )
        ordered_words = F.flatten(F.sort_array(F.collect_list("piece"))["words"])
        return pieces.groupBy("shard", "position", "source").agg(
            ordered_words.alias("words")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    source: str = "source",
    text: str = "text",
    size: str | None = None,
) -> MixPlan:
    """Plan a mix in which each source contributes its target word count, rounded to the nearest word.

    ``weights`` has ``source`` and ``weight`` columns; sources with a missing or non-positive weight are not sampled.
    Targets are proportional to weight, and any shortfall caused by ``max_passes`` is redistributed to other sources.
    ``size`` optionally names a word count column, which is sufficient for ``MixPlan.usage``. The plan is deterministic
    for the given rows and seed.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled; long texts span
    multiple blocks. Duplicate rows are separate documents, distributed across blocks like any others. Empty input gives
    an empty mix. Other columns, including nulls, pass through unless their names collide with an output column.
    """
    num_words = (
        F.greatest(F.col(size).cast("long"), F.lit(0))
        if size
        else word_count(F.col(text))
    )
    sort_key = F.xxhash64(F.lit(settings.seed), row_digest())
    stored = materialize_with_row_ids(
        pack_row(
            docs, source=_source_key(F.col(source)), size=num_words, order=sort_key
        )
    )
    sources = _compute_source_targets(stored, weights, settings)

    # Slots are exploded from a few count rows, so by default Spark would generate them in one task and broadcast them.
    quotas = _compute_source_quotas(sources, settings)
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 1
    num_partitions = min(math.ceil(total_blocks / _BLOCKS_PER_TASK), _MAX_TASKS)
    slots = _assign_shard_slots(
        _sample_shard_counts(quotas, total_blocks, num_partitions, settings),
        num_partitions,
        settings,
    ).hint("merge")

    assigned = _pack_word_ranges(stored, settings.block_words).join(
        slots, ["source", "block"]
    )
    pieces = assigned.withColumn(
        "length", F.least("length", F.col("room") - F.col("offset"))
    ).filter("length > 0")
    return MixPlan(stored, sources, pieces, text)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Build weights for ``mix_sources`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    numbered = add_global_row_number(
        docs.select(F.col(source).alias("source")).distinct(),
        [F.asc_nulls_last("source")],
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]), (F.col("place") - 1) % len(cycle)
    )
    return numbered.select("source", weight.alias("weight"))


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("name"))


def _slice_words(words: Column, word_range: Column) -> Column:
    return slice_inclusive(
        words, word_range["first"], word_range["first"] + word_range.length - 1
    )


def _compute_source_targets(
    stored: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source``. Only global aggregates are collected to the driver."""
    source_weights = weights.groupBy(_source_key(F.col("source")).alias("source")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = stored.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_sizes.join(source_weights, "source", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * settings.max_passes

    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= limit
        remaining_words = F.sum("source_size") * settings.share - F.sum(
            F.when(is_capped, limit).otherwise(0)
        )
        num_capped, next_rate = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight))),
        ).first()
        if num_capped <= prev_num_capped or next_rate is None:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, limit).alias("target"),
            )
        words_per_weight = next_rate
        prev_num_capped = num_capped


def _pack_word_ranges(stored: DataFrame, block_words: int) -> DataFrame:
    """Pack each source's rows into blocks, returning word ranges (``first``, ``length``) and their block ``offset``."""
    salted = salt_duplicate_rows(
        stored.select("row_id", "source", "size", "order").filter("size > 0")
    )
    rows = add_cumulative_offsets(salted, "size", by=["source"])
    start = F.col("start")
    end = F.col("start") + F.col("size")
    block_start = F.col("block") * block_words
    spanned_blocks = F.sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    range_start = F.greatest(start, block_start)
    return rows.withColumn("block", F.explode(spanned_blocks)).select(
        "row_id",
        "source",
        "block",
        (range_start - start).alias("first"),
        (range_start - block_start).alias("offset"),
        (F.least(end, block_start + block_words) - range_start).alias("length"),
    )


def _compute_source_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute the number of ``words`` and ``blocks`` that each source contributes."""
    size = F.col("source_size")
    quota = F.round("target").cast("long")
    num_blocks = integer_divide(quota, size) * _block_count(
        size, settings
    ) + _block_count(quota % size, settings)
    return sources.filter(quota > 0).select(
        "source", "source_size", quota.alias("words"), num_blocks.alias("blocks")
    )


def _sample_shard_counts(
    quotas: DataFrame, total_blocks: int, num_partitions: int, settings: MixSettings
) -> DataFrame:
    """Sample block counts per shard and source from a multinomial conditioned on the source totals.

    Independent draws would deviate widely from a small source's target and could oversample it. Instead, each source
    gets one index (``ticket``) per target block, and a pseudorandom permutation maps the indices to shard slots.
    """
    last = F.col("start") + F.col("blocks") - 1
    step = F.lit(_TICKETS_PER_ROW)
    ranges = add_cumulative_offsets(
        quotas.withColumn("order", F.xxhash64("source")), "blocks"
    )
    batches = ranges.withColumn(
        "bundle", F.explode(F.sequence("start", last, step))
    ).repartition(num_partitions, "bundle")
    indices = batches.withColumn(
        "ticket",
        F.explode(F.sequence("bundle", F.least(F.col("bundle") + step - 1, last))),
    )
    shard = integer_divide(
        permute(F.col("ticket"), F.lit(total_blocks), F.lit(settings.seed)),
        settings.shard_blocks,
    )
    return indices.groupBy(shard.alias("shard"), "source", "source_size", "words").agg(
        F.count("*").alias("drawn")
    )


def _assign_shard_slots(
    counts: DataFrame, num_partitions: int, settings: MixSettings
) -> DataFrame:
    """Assign a ``source``, ``pass``, ``block`` and word capacity (``room``) to each (``shard``, ``position``).

    Every shard samples from a large source, so its draws are numbered one range at a time, like its word offsets.
    """
    offsets = add_cumulative_offsets(
        counts.withColumn("order", F.xxhash64("source", "shard")),
        "drawn",
        by=["source"],
    )
    draw_ids = F.sequence("start", F.col("start") + F.col("drawn") - 1)
    draws = offsets.repartition(num_partitions, "shard").withColumn(
        "draw", F.explode(draw_ids)
    )

    size = F.col("source_size")
    seed = F.lit(settings.seed)
    blocks_per_pass = _block_count(size, settings)
    full_blocks = integer_divide(size, settings.block_words)
    source_pass = integer_divide(F.col("draw"), blocks_per_pass)
    index_in_pass = F.col("draw") % blocks_per_pass
    permuted_index = permute(
        index_in_pass, full_blocks, F.xxhash64(seed, "source", source_pass)
    )
    remaining_words = (
        F.least(size, F.col("words") - source_pass * size)
        - index_in_pass * settings.block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(seed, "source", "draw"), "source", "draw"
    )
    # A non-nullable join key stops Spark from adding a null filter, which would evaluate the permutation twice.
    block = F.coalesce(
        F.when(index_in_pass < full_blocks, permuted_index), index_in_pass, F.lit(0)
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
        "source",
        source_pass.alias("pass"),
        block.alias("block"),
        F.least(F.lit(settings.block_words), remaining_words).alias("room"),
    )


def _block_count(num_words: Column, settings: MixSettings) -> Column:
    return integer_divide(num_words + settings.block_words - 1, settings.block_words)
