"""Deterministic stratified splits and class weights.

One class can contain most of the fleet, so a class is never sorted in a single partition. Drivers are ordered by a
seeded hash of their id, numbered within hash buckets, and offset by the sizes of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.numbers import integer_divide
from fleetrisk.operators.joins import join_group_values

SEED = 42
TEST_FRACTION = 0.3

_SLICE_BITS = 14


def stratified_split(
    drivers: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``test_fraction`` of each class in each ``by`` group, rounded to the nearest row."""
    is_test = F.col("_position") < F.floor(F.col("_class_size") * test_fraction + 0.5)
    return _shuffle_within_class(drivers, [*by, label_col], seed).select(
        *drivers.columns, is_test.alias("is_test")
    )


def stratified_folds(
    drivers: DataFrame, label_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a class, fold sizes differ by at most one row."""
    fold = integer_divide(F.col("_position") * num_folds, F.col("_class_size")).cast(
        "int"
    )
    return _shuffle_within_class(drivers, [label_col], seed).select(
        *drivers.columns, fold.alias("fold")
    )


def stratified_sample(
    drivers: DataFrame,
    label_col: str,
    num_negatives: int,
    num_positives: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample the given number of drivers from each class, independently of the holdout split."""
    sample_size = F.when(F.col(label_col) == 1, num_positives).otherwise(num_negatives)
    return (
        _shuffle_within_class(drivers, [label_col], seed + 1)
        .filter(F.col("_position") < sample_size)
        .select(*drivers.columns)
    )


def balanced_weights(
    drivers: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    fixed_groups: bool = False,
) -> DataFrame:
    """Add a ``weight`` column that gives both classes equal total weight and sums to the number of drivers."""
    sizes = drivers.groupBy(*by).agg(
        F.count("*").alias("_drivers"), F.sum(label_col).alias("_positives")
    )
    weight = balanced_weight(F.col(label_col), F.col("_drivers"), F.col("_positives"))
    return join_group_values(drivers, sizes, by, fixed_groups).select(
        *drivers.columns, weight.alias("weight")
    )


def balanced_weight(
    label: Column, num_drivers: Column, num_positives: Column
) -> Column:
    """Return the balanced class weight: ``num_drivers`` / (number of classes present * size of the row's class)."""
    class_size = F.when(label == 1, num_positives).otherwise(
        num_drivers - num_positives
    )
    return F.when(class_size == num_drivers, 1.0).otherwise(
        num_drivers / (2.0 * class_size)
    )


def _shuffle_within_class(
    drivers: DataFrame, strata_cols: list[str], seed: int
) -> DataFrame:
    """Add each driver's zero-based pseudorandom ``_position`` within its class, and the ``_class_size``."""
    driver_hash = F.xxhash64(F.lit(seed), "driver")
    bucketed = drivers.withColumn("_slice", F.shiftright(driver_hash, 64 - _SLICE_BITS))
    class_window = Window.partitionBy(*strata_cols)
    offsets = bucketed.groupBy(*strata_cols, "_slice").agg(F.count("*").alias("_size"))
    offsets = offsets.withColumns(
        {
            "_before": F.sum("_size").over(class_window.orderBy("_slice"))
            - F.col("_size"),
            "_class_size": F.sum("_size").over(class_window),
        }
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*strata_cols, "_slice").orderBy(driver_hash, "driver")
    )
    return bucketed.join(offsets, [*strata_cols, "_slice"]).withColumn(
        "_position", F.col("_before") + rank_in_bucket - 1
    )
