"""KPIs, the distribution of total alarms and speed-vs-alarms scatter data, computed from the driver summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.numbers import round_ratio, stable, integer_divide
from fleetrisk.functions.risk import CLOSED_BANDS
from fleetrisk.operators.distributions import compute_histogram, compute_kde_curve
from fleetrisk.operators.filters import AccidentMode, filter_alarm_range


def fleet_kpis(summary: DataFrame) -> DataFrame:
    """Return one row of KPIs: driver count, drivers with an accident and mean alarms (2 decimals, null if empty)."""
    return summary.agg(*_kpi_aggregates(F.lit(True)))


def compute_kpis_by_accident_mode(
    summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs per group and ``accident_filter``, including filters that match no drivers."""
    mode_structs = [
        F.struct(
            F.lit(mode.value).alias("accident_filter"), *_kpi_aggregates(mode.passes())
        )
        for mode in AccidentMode
    ]
    return (
        summary.groupBy(*by)
        .agg(F.array(*mode_structs).alias("modes"))
        .select(*by, F.inline("modes"))
    )


def build_run_summary(summary: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return one row of totals for an analysis run. Risk band counts are null if the summary has no scores."""
    has_scores = "risk_category" in summary.columns
    combined = summary.unionByName(
        accidents.select(F.lit(1).alias("accident_record")), allowMissingColumns=True
    )
    band_counts = [
        (
            F.count_if(F.col("risk_category") == label)
            if has_scores
            else F.lit(None).cast("long")
        ).alias(name)
        for name, label in zip(
            ("low_risk", "medium_risk", "high_risk"), CLOSED_BANDS.labels
        )
    ]
    return combined.agg(
        F.count("driver").alias("total_drivers"),
        F.count_if(F.col("has_accident") == 1).alias("drivers_with_accident"),
        F.zeroifnull(F.sum("total_alarms")).alias("total_alarms"),
        F.count("accident_record").alias("accident_records"),
        F.lit(has_scores).alias("model_trained"),
        *band_counts,
    )


def total_alarms_histogram(
    summary: DataFrame, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Compute the histogram of ``total_alarms`` for drivers within the inclusive bounds (all drivers by default)."""
    return compute_histogram(filter_alarm_range(summary, lower, upper), "total_alarms")


def total_alarms_density(
    summary: DataFrame, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Compute the kernel density estimate (KDE) curve that overlays ``total_alarms_histogram``."""
    return compute_kde_curve(filter_alarm_range(summary, lower, upper), "total_alarms")


def speed_vs_alarms(summary: DataFrame) -> DataFrame:
    """Return one scatter plot point per driver with a non-null ``avg_speed``."""
    return summary.filter(F.col("avg_speed").isNotNull()).select(
        "driver", "avg_speed", "total_alarms", "has_accident"
    )


def speed_vs_alarms_grid(summary: DataFrame, alarm_bin_width: int = 5) -> DataFrame:
    """Count scatter points in bins of 1 km/h by ``alarm_bin_width`` alarms, so any fleet size can be plotted."""
    speed_bin = F.floor(
        F.greatest(
            F.least(stable(F.col("avg_speed")), F.lit(2.0**62)), F.lit(-(2.0**62))
        )
    )
    alarm_bin = integer_divide(F.col("total_alarms"), alarm_bin_width) * alarm_bin_width
    group_keys = [
        speed_bin.alias("speed_from"),
        alarm_bin.alias("alarms_from"),
        "has_accident",
    ]
    return (
        speed_vs_alarms(summary).groupBy(*group_keys).agg(F.count("*").alias("drivers"))
    )


def _kpi_aggregates(condition: Column) -> list[Column]:
    driver_count = F.count_if(condition)
    return [
        driver_count.alias("total_drivers"),
        F.count_if(condition & (F.col("has_accident") == 1)).alias(
            "drivers_with_accident"
        ),
        round_ratio(
            F.sum(F.when(condition, F.col("total_alarms"))), driver_count, 2
        ).alias("avg_alarms"),
    ]
