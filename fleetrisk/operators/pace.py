"""Driver speed estimates adjusted for the operation lines driven.

The model is ``speed = fleet mean + driver effect + line effect``, with a ridge penalty on all effects. Given the line
effects, each driver's effect has a closed form. Substituting it leaves a symmetric system with one equation per line,
which the conjugate gradient method solves in a few iterations over the (driver, line) totals. The line-by-line matrix
is never materialized, and each iteration collects only a few scalars.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.operators.joins import salted_join
from fleetrisk.scratch import materialize

PENALTY = 10.0
MAX_PASSES = 500
MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class _SpeedTotals:
    """Speed totals per driver and line, and whether a table with one row per line is small enough to broadcast."""

    cells: DataFrame
    few_lines: bool

    def with_lines(self, lines: DataFrame) -> DataFrame:
        if self.few_lines:
            return self.cells.join(F.broadcast(lines), "operation_line")
        return salted_join(self.cells, lines, ["operation_line"], "driver", how="inner")


def route_adjusted_speed(
    alarms: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5
) -> DataFrame:
    """Compute each driver's mean ``raw_speed`` and the ``adjusted_speed`` expected on an average line.

    Alarms with a null speed or line are excluded. ``penalty`` acts as that many pseudo-observations at the fleet mean,
    so drivers with few readings are not ranked on noise. ``tolerance`` bounds the error relative to the fleet mean.
    """
    cells = materialize(_aggregate_speed_totals(alarms, penalty))
    fleet_mean, line_bytes = _fleet_mean_and_line_bytes(cells)
    centered_sum = F.col("reading_sum") - fleet_mean * F.col("readings")
    totals = _SpeedTotals(
        cells.withColumn("excess", centered_sum),
        few_lines=line_bytes <= MAX_BROADCAST_BYTES,
    )
    line_effects = _solve_line_effects(totals, penalty, tolerance * abs(fleet_mean))
    residual_sum = F.sum(F.col("excess") - F.col("readings") * F.col("effect"))
    by_driver = totals.with_lines(line_effects).groupBy("driver")
    return by_driver.agg(
        F.sum("readings").alias("readings"),
        (F.sum("reading_sum") / F.sum("readings")).alias("raw_speed"),
        (fleet_mean + residual_sum / (F.sum("readings") + penalty)).alias(
            "adjusted_speed"
        ),
    )


def _aggregate_speed_totals(alarms: DataFrame, penalty: float) -> DataFrame:
    """Count and sum speeds per driver and line. ``share`` is ``readings / (driver's total readings + penalty)``."""
    cells = (
        alarms.filter(F.col("operation_line").isNotNull())
        .groupBy("driver", "operation_line")
        .agg(
            F.count("speed_kmh").alias("readings"),
            F.sum("speed_kmh").alias("reading_sum"),
        )
        .filter(F.col("readings") > 0)
    )
    driver_readings = F.sum("readings").over(Window.partitionBy("driver"))
    return cells.withColumn("share", F.col("readings") / (driver_readings + penalty))


def _fleet_mean_and_line_bytes(cells: DataFrame) -> tuple[float, int]:
    lines = cells.groupBy("operation_line").agg(
        F.sum("readings").alias("readings"), F.sum("reading_sum").alias("sum")
    )
    mean, size_bytes = lines.agg(
        F.sum("sum") / F.sum("readings"), F.sum(F.octet_length("operation_line") + 64)
    ).first()
    if not math.isfinite(mean or 0.0):
        raise ArithmeticError("the speeds are too large to be summed")
    return mean or 0.0, size_bytes or 0


def _solve_line_effects(
    totals: _SpeedTotals, penalty: float, abs_tolerance: float
) -> DataFrame:
    """Solve for each line's ``effect`` using conjugate gradient with a Jacobi (diagonal) preconditioner."""
    # Cache totals partitioned by driver to avoid reshuffling each iteration. Lost partitions reload from the checkpoint.
    num_partitions = max(1, totals.cells.rdd.getNumPartitions())
    cached_cells = (
        totals.cells.repartition(num_partitions, "driver")
        .sortWithinPartitions("driver")
        .persist()
    )
    totals = _SpeedTotals(cached_cells, totals.few_lines)
    residual = F.col("residual")
    direction = F.col("direction")
    try:
        lines = materialize(_build_line_equations(cached_cells, penalty))
        norm_sq, error_bound = _residual_norm_and_error_bound(lines)
        abs_tolerance = max(abs_tolerance, error_bound * 1e-12)
        beta = 0.0
        for _ in range(MAX_PASSES):
            if error_bound <= abs_tolerance:
                return lines.select("operation_line", "effect")
            lines = lines.withColumn(
                "direction", residual / F.col("diagonal") + beta * direction
            )
            lines = materialize(_with_matrix_vector_product(totals, lines, penalty))
            alpha = norm_sq / lines.agg(F.sum(direction * F.col("response"))).first()[0]
            updates = {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * F.col("response"),
            }
            lines = lines.withColumns(updates).drop("response")
            prev_norm_sq, (norm_sq, error_bound) = (
                norm_sq,
                _residual_norm_and_error_bound(lines),
            )
            beta = norm_sq / prev_norm_sq
        raise ArithmeticError(
            f"line effects are still off by up to {error_bound} km/h after {MAX_PASSES} passes"
        )
    finally:
        cached_cells.unpersist()


def _build_line_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Initialize each line's solver state at zero effects: its ``residual``, ``diagonal`` entry and ``row_sum``."""
    driver_window = Window.partitionBy("driver")
    readings = F.col("readings")
    share = F.col("share")
    cells = cells.withColumn("driver_excess", F.sum("excess").over(driver_window))
    return cells.groupBy("operation_line").agg(
        F.sum(F.col("excess") - share * F.col("driver_excess")).alias("residual"),
        (penalty + F.sum(readings * (1 - share))).alias("diagonal"),
        (penalty * (1 + F.sum(share))).alias("row_sum"),
        F.lit(0.0).alias("effect"),
        F.lit(0.0).alias("direction"),
    )


def _with_matrix_vector_product(
    totals: _SpeedTotals, lines: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix and ``direction``, computed from per-driver sums."""
    weighted = F.col("readings") * F.col("direction")
    cells = totals.with_lines(lines.select("operation_line", "direction"))
    cells = cells.withColumn(
        "driver_moved", F.sum(weighted).over(Window.partitionBy("driver"))
    )
    sums = cells.groupBy("operation_line").agg(
        F.sum(weighted - F.col("share") * F.col("driver_moved")).alias("data")
    )
    joined = lines.join(sums, "operation_line")
    return joined.select(
        *lines.columns, (F.col("data") + penalty * F.col("direction")).alias("response")
    )


def _residual_norm_and_error_bound(lines: DataFrame) -> tuple[float, float]:
    """Return the squared preconditioned residual norm and an upper bound on the error of any effect.

    The matrix has no positive off-diagonal entries, so each effect's error is bounded by the largest ratio of an
    absolute residual to its row sum.
    """
    residual = F.col("residual")
    norm_sq, error_bound = lines.agg(
        F.sum(residual * residual / F.col("diagonal")),
        F.max(F.abs(residual) / F.col("row_sum")),
    ).first()
    return norm_sq or 0.0, error_bound or 0.0
