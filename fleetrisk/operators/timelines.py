"""Alarm time series: rolling totals, pre-accident lookback windows and sessionization into episodes.

Alarms are always pre-aggregated by day, second or time bucket before a window function is applied, so window partition
size is bounded by the time range rather than a driver's alarm count. Alarms with a null start time are dropped after
the aggregation, because filtering before it would parse every timestamp twice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.functions.alarms import severity_weight
from fleetrisk.functions.clock import wall_clock_seconds
from fleetrisk.functions.numbers import integer_divide
from fleetrisk.operators.accidents import accidents_with_valid_time
from fleetrisk.operators.joins import prefilter_by_keys, salted_join

DAYS_PER_WEEK = 7
EPISODE_GAP_SECONDS = 300


def compute_rolling_driver_severity(
    alarms: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute alarm count and severity per driver and alarm date, with rolling totals over ``days`` calendar days."""
    daily = _aggregate_alarms_by_period(
        alarms, F.col("alarm_start_time").cast("date").alias("alarm_date")
    )
    rolling_window = (
        Window.partitionBy("driver")
        .orderBy(F.unix_date("alarm_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "driver",
        "alarm_date",
        "alarms",
        F.col("severity").cast("double"),
        F.sum("alarms").over(rolling_window).alias(f"alarms_{days}d"),
        F.sum(daily["severity"])
        .over(rolling_window)
        .cast("double")
        .alias(f"severity_{days}d"),
    )


def alarms_before_accident(
    alarms: DataFrame, accidents: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate the driver's alarms in ``[accident_time - days, accident_time)`` for each accident with a valid time.

    Avoids joining accidents directly to alarms, which would cause a many-to-many row explosion for shared logins.
    Instead, each accident looks up the running totals of the few days in its lookback window and sums them.
    """
    join_keys = ["driver", "accident_time"]
    valid_accidents = accidents_with_valid_time(accidents).select("row_no", *join_keys)
    probe_totals = _lookup_running_day_totals(
        alarms,
        _build_lookback_probes(valid_accidents.select(*join_keys).distinct(), days),
    )
    sign = F.col("sign")
    alarm_count = F.sum(sign * F.col("alarms"))
    accident_time = F.when(sign > 0, F.col("time")).otherwise(
        F.col("time") + F.make_dt_interval(F.lit(days))
    )
    totals = probe_totals.groupBy("driver", accident_time.alias("accident_time")).agg(
        alarm_count.alias("alarms"),
        F.sum(sign * F.col("severity")).cast("double").alias("severity"),
        F.when(alarm_count > 0, F.max("last_alarm")).alias("last_alarm"),
    )
    joined = salted_join(valid_accidents, totals, join_keys, "row_no").fillna(
        0, ["alarms", "severity"]
    )
    return joined.select("row_no", *join_keys, "alarms", "severity", "last_alarm")


def alarm_episodes(
    alarms: DataFrame, gap_seconds: int = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Sessionize each driver's alarms into episodes whose consecutive start times are at most ``gap_seconds`` apart."""
    episodes = merge_spans(
        with_episode_start(build_alarm_spans(alarms, gap_seconds), gap_seconds)
    )
    return episodes.withColumn("severity", F.col("severity").cast("double"))


def build_alarm_spans(alarms: DataFrame, gap_seconds: int) -> DataFrame:
    """Build one span per driver and gap-sized time bucket. A span's alarms always belong to the same episode."""
    start_time = F.col("alarm_start_time")
    bucket = integer_divide(wall_clock_seconds(start_time), gap_seconds + 1).alias(
        "slot"
    )
    spans = _aggregate_alarms_by_period(
        alarms,
        bucket,
        F.min(start_time).alias("first_alarm"),
        F.max(start_time).alias("last_alarm"),
    )
    return spans.select("driver", "first_alarm", "last_alarm", "alarms", "severity")


def with_episode_start(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add the start time of each span's episode. Spans may overlap and may be previously computed episodes."""
    driver_window = Window.partitionBy("driver").orderBy("first_alarm")
    previous_end = F.max("last_alarm").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        wall_clock_seconds(F.col("first_alarm")) - wall_clock_seconds(previous_end)
        <= gap_seconds
    )
    with_boundaries = spans.withColumn(
        "episode_start", F.when(is_within_gap, None).otherwise(F.col("first_alarm"))
    )
    return with_boundaries.withColumn(
        "episode_start", F.max("episode_start").over(driver_window)
    )


def merge_spans(spans: DataFrame, *other_aggregates: Column) -> DataFrame:
    """Merge spans into one row per driver and ``episode_start``, keeping the span schema."""
    episodes = spans.groupBy("driver", F.col("episode_start").alias("first_alarm"))
    return episodes.agg(
        F.max("last_alarm").alias("last_alarm"),
        F.sum("alarms").alias("alarms"),
        F.sum("severity").cast(spans.schema["severity"].dataType).alias("severity"),
        *other_aggregates,
    )


def _aggregate_alarms_by_period(
    alarms: DataFrame, period: Column, *other_aggregates: Column
) -> DataFrame:
    """Compute the ``alarms`` count and exact ``severity`` sum per driver and start time period."""
    severity = F.sum(severity_weight(F.col("alarm_type"))).alias("severity")
    alarm_count = F.count("alarm_start_time").alias("alarms")
    totals = alarms.groupBy("driver", period).agg(
        alarm_count, severity, *other_aggregates
    )
    return totals.filter(F.col("alarms") > 0)


def _build_lookback_probes(accident_keys: DataFrame, days: int) -> DataFrame:
    """Build probe rows per accident. Each requests a ``day``'s total before ``time``, to be multiplied by ``sign``.

    Each day in the lookback window is counted in full, except the last, which ends at the accident. A negative probe
    subtracts the part of the first day before the window starts. ``time`` is the accident time, or ``days`` days
    earlier for the negative probe, so it also identifies the accident.
    """
    accident_time = F.col("accident_time")

    def build_probe(days_back: int, cutoff_time: Column, sign: int) -> Column:
        day = F.date_sub(accident_time.cast("date"), days_back)
        return F.struct(
            day.alias("day"), cutoff_time.alias("time"), F.lit(sign).alias("sign")
        )

    probes = [build_probe(days_back, accident_time, 1) for days_back in range(days + 1)]
    probes.append(
        build_probe(days, accident_time - F.make_dt_interval(F.lit(days)), -1)
    )
    return accident_keys.select("driver", F.inline(F.array(*probes)))


def _lookup_running_day_totals(alarms: DataFrame, probes: DataFrame) -> DataFrame:
    """Look up the running totals for each probe's driver and day, strictly before its time.

    This is an as-of join implemented as a union and a window. Alarms on days with no probe are filtered out first, and
    probes with no earlier alarm that day are omitted.
    """
    # Using an expression rather than a column avoids shuffling the alarm date alongside its timestamp.
    join_keys = ["driver", F.col("alarm_start_time").cast("date")]
    probe_days = probes.select(
        "driver", F.col("day").alias("alarm_start_time")
    ).distinct()
    filtered_alarms = prefilter_by_keys(alarms, probe_days, join_keys, may_shuffle=True)
    per_second_totals = _aggregate_alarms_by_period(
        filtered_alarms, F.col("alarm_start_time").alias("time")
    )
    per_second_totals = per_second_totals.withColumns(
        {"day": F.col("time").cast("date"), "last_alarm": F.col("time")}
    )
    timeline = per_second_totals.unionByName(probes, allowMissingColumns=True)
    running_window = (
        Window.partitionBy("driver", "day")
        .orderBy("time", F.asc_nulls_last("sign"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggregates = {
        name: F.sum(name).over(running_window) for name in ("alarms", "severity")
    }
    running_aggregates["last_alarm"] = F.max("last_alarm").over(running_window)
    return timeline.withColumns(running_aggregates).filter(
        F.col("sign").isNotNull() & (F.col("alarms") > 0)
    )
