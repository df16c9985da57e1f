"""Statistics for histograms, density curves, box plots and violin plots, computed for all groups at once.

The input has one row per driver and group, and group keys are not null.

Integer columns are assumed to hold counts. Counts that sum to N have fewer than sqrt(2N) distinct values, so each group
reduces to a small frequency table on which window functions are cheap and all results are exact. Any other column, such
as a score, can be unique per driver, so it is only aggregated, never sorted or collected by group. Set ``fixed_groups``
only if the number of groups does not grow with the data, as the group statistics are then broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fleetrisk.operators.joins import join_group_values

BINS = 30
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
NEGLIGIBLE_DENSITY = 1e-12

# KDE bin width as a fraction of the bandwidth. Merging each bin's scores at their mean changes a curve by about 0.01%.
_KDE_BIN_WIDTH = 1 / 32


def compute_histogram(
    table: DataFrame,
    column: str,
    by: Sequence[str] = (),
    num_bins: int = BINS,
    fixed_groups: bool = False,
) -> DataFrame:
    """Count ``drivers`` in equal-width bins from each group's minimum to its maximum, including empty bins.

    The maximum falls in the last bin. If all values are equal, the range is padded by 0.5 on each side.
    """
    low, high = F.col("low"), F.col("high")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    values = _weighted_values(table, column, by, fixed_groups).withColumns(
        {"low": low - padding, "high": high + padding}
    )
    assigned_bin = F.least(
        F.floor(num_bins * (F.col("value") - low) / (high - low)), F.lit(num_bins - 1)
    ).cast("int")
    bin_counts = (
        values.groupBy(*by, "low", "high", assigned_bin.alias("bin"))
        .agg(F.sum("weight").alias("drivers"))
        .groupBy(*by, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "drivers"))).alias(
                "filled"
            )
        )
    )
    bin_index = F.col("bin")
    return bin_counts.withColumn("bin", _explode_range(num_bins)).select(
        *by,
        bin_index,
        (low + bin_index * (high - low) / num_bins).alias("bin_low"),
        (low + (bin_index + 1) * (high - low) / num_bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("filled", bin_index)).alias("drivers"),
    )


def compute_kde_curve(
    table: DataFrame,
    column: str,
    by: Sequence[str] = (),
    num_points: int = 200,
    num_bins: int = BINS,
    fixed_groups: bool = False,
) -> DataFrame:
    """Compute a Gaussian KDE over each group's range, with its ``height`` scaled to overlay the histogram.

    The bandwidth follows Scott's rule. A group with fewer than two distinct values has no curve.
    """
    values = _with_bandwidth(_weighted_values(table, column, by, fixed_groups))
    if not _is_integral_column(table, column):
        values = _bin_close_values(values, by)
    height = (
        F.col("density") * F.col("drivers") * (F.col("high") - F.col("low")) / num_bins
    )
    return _estimate_density(values, by, num_points, cut=0).select(
        *by, "point", "x", _zero_if_negligible(height).alias("height")
    )


def compute_violin_profile(
    table: DataFrame, column: str, by: Sequence[str] = (), num_points: int = 100
) -> DataFrame:
    """Compute a count column's quartiles and density per group, extending two bandwidths beyond the group's range."""
    values = _with_bandwidth(
        _with_quartiles(_value_counts_with_stats(table, column, by), by)
    )
    densities = _estimate_density(
        values, by, num_points, cut=2, carried=list(QUARTILES)
    )
    return densities.select(
        *by,
        "point",
        "x",
        _zero_if_negligible(F.col("density")).alias("density"),
        *QUARTILES,
    )


def compute_box_stats(
    table: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a count column's interpolated quartiles, whiskers (extremes within the IQR fences) and outlier counts."""
    value = F.col("value")
    is_inlier = value.between(*_fences())
    grouped = _with_quartiles(_value_counts_with_stats(table, column, by), by).groupBy(
        *by, "drivers", *QUARTILES
    )
    return grouped.agg(
        F.least(F.min(F.when(is_inlier, value)), "q1").alias("whisker_low"),
        F.greatest(F.max(F.when(is_inlier, value)), "q3").alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("outliers"),
    )


def find_iqr_outliers(
    table: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose count is strictly outside their group's IQR fences, with the ``side`` and ``fence``."""
    quartiles = compute_box_stats(table, column, by).select(*by, "q1", "q3")
    low_fence, high_fence = _fences()
    is_low = F.col(column) < low_fence
    outliers = join_group_values(table, quartiles, by).filter(
        is_low | (F.col(column) > high_fence)
    )
    return outliers.select(
        *by,
        *(name for name in table.columns if name not in by),
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, low_fence).otherwise(high_fence).alias("fence"),
    )


def _is_integral_column(table: DataFrame, column: str) -> bool:
    return isinstance(table.schema[column].dataType, IntegralType)


def _weighted_values(
    table: DataFrame, column: str, by: Sequence[str], fixed_groups: bool
) -> DataFrame:
    """Count each distinct ``value`` as ``weight``; add its group's ``drivers``, ``low``, ``high`` and ``deviation``."""
    if _is_integral_column(table, column):
        return _value_counts_with_stats(table, column, by)
    value = F.col(column).cast("double")
    group_stats = table.groupBy(*by).agg(
        F.count(value).alias("drivers"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.stddev_samp(value).alias("deviation"),
    )
    return join_group_values(
        _count_values(table, column, by), group_stats, by, fixed_groups
    )


def _count_values(table: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    non_null = table.filter(F.col(column).isNotNull())
    return non_null.groupBy(*by, F.col(column).cast("double").alias("value")).agg(
        F.count("*").alias("weight")
    )


def _value_counts_with_stats(
    table: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    if not _is_integral_column(table, column):
        raise TypeError(
            f"exact quartiles are computed for counts only, and {column} is not an integer column"
        )
    window = Window.partitionBy(*by)
    value, weight = F.col("value"), F.col("weight")
    with_stats = _count_values(table, column, by).withColumns(
        {
            "drivers": F.sum(weight).over(window),
            "low": F.min(value).over(window),
            "high": F.max(value).over(window),
            "mean": F.sum(weight * value).over(window) / F.sum(weight).over(window),
        }
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2).over(window)
    return with_stats.withColumn(
        "deviation", F.sqrt(F.try_divide(sum_of_squares, F.col("drivers") - 1))
    )


def _with_quartiles(frequencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the group's quartiles, interpolated linearly at the zero-based position ``(drivers - 1) * quantile``."""
    window = Window.partitionBy(*by)

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("reached") > position, F.col("value"))).over(window)

    quartiles = {}
    for name, quantile in QUARTILES.items():
        position = (F.col("drivers") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        quartiles[name] = lower + (position - F.floor(position)) * (upper - lower)
    return frequencies.withColumn(
        "reached", F.sum("weight").over(window.orderBy("value"))
    ).withColumns(quartiles)


def _fences() -> tuple[Column, Column]:
    scaled_iqr = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - scaled_iqr, F.col("q3") + scaled_iqr


def _with_bandwidth(values: DataFrame) -> DataFrame:
    non_constant = values.filter(
        (F.col("low") < F.col("high")) & (F.col("deviation") > 0)
    )
    return non_constant.withColumn(
        "bandwidth", F.col("deviation") * F.pow("drivers", -1 / 5)
    )


def _group_stat_aggregates(extra_columns: Sequence[str] = ()) -> list[Column]:
    return [
        F.min(name).alias(name)
        for name in ("drivers", "low", "high", "bandwidth", *extra_columns)
    ]


def _bin_close_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    bin_index = F.floor(
        (F.col("value") - F.col("low")) / F.col("bandwidth") / _KDE_BIN_WIDTH
    ).alias("pool")
    mean = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    return values.groupBy(*by, bin_index).agg(
        mean.alias("value"), F.sum("weight").alias("weight"), *_group_stat_aggregates()
    )


def _estimate_density(
    values: DataFrame,
    by: Sequence[str],
    num_points: int,
    cut: float,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Estimate ``density`` on an evenly spaced grid that extends ``cut`` bandwidths beyond each group's range."""
    bandwidth = F.col("bandwidth")
    point = F.col("point")
    start = F.col("low") - cut * bandwidth
    end = F.col("high") + cut * bandwidth
    x = F.when(point == num_points - 1, end).otherwise(
        start + point * (end - start) / (num_points - 1)
    )
    distance = (x - F.col("value")) / bandwidth
    kernel_sum = F.sum(F.col("weight") * F.exp(-distance * distance / 2)).alias(
        "kernel_sum"
    )
    sums = (
        values.withColumn("point", _explode_range(num_points))
        .groupBy(*by, point)
        .agg(kernel_sum, *_group_stat_aggregates(carried))
    )
    normalizer = F.col("drivers") * bandwidth * math.sqrt(2 * math.pi)
    return sums.withColumns({"x": x, "density": F.col("kernel_sum") / normalizer})


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _zero_if_negligible(density: Column) -> Column:
    return F.when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
