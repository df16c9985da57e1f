"""Route safety metrics. A *route* is an item in a driver's ``routes``; a *line* is an exact ``operation_line``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.functions.alarms import (
    is_fatigue_alarm,
    is_speeding_alarm,
    severity_weight,
)
from fleetrisk.functions.clock import is_night
from fleetrisk.functions.routes import split_routes
from fleetrisk.operators.accidents import flag_accidents
from fleetrisk.operators.features import severity_aggregate
from fleetrisk.operators.kpis import compute_kpis_by_accident_mode
from fleetrisk.operators.ranking import add_global_row_number, get_top_n_rows


def get_distinct_routes(summary: DataFrame) -> DataFrame:
    """Return the distinct routes for the report's route filter, numbered in code point order."""
    return add_global_row_number(
        _explode_routes(summary).select("route").distinct(), ["route"]
    )


def get_routes_from_alarms(alarms: DataFrame) -> DataFrame:
    """Compute ``get_distinct_routes`` from alarms by splitting each line, including ``''`` if a driver has no line."""
    grouped = alarms.groupingSets(
        [["operation_line"], ["driver"]], "operation_line", "driver"
    )
    counts = grouped.agg(F.count("operation_line").alias("on_a_line"))
    is_option = F.col("operation_line").isNotNull() | F.col("driver").isNotNull() & (
        F.col("on_a_line") == 0
    )
    return get_distinct_routes(
        counts.filter(is_option).select(
            F.coalesce("operation_line", F.lit("")).alias("routes")
        )
    )


def route_kpis(summary: DataFrame) -> DataFrame:
    """Compute the report's KPIs for each combination of route and accident filter."""
    return compute_kpis_by_accident_mode(_explode_routes(summary), ["route"])


def route_scorecard(alarms: DataFrame, accidents: DataFrame) -> DataFrame:
    """Aggregate alarms, drivers, accident involvement, severity, speed, fatigue, speeding and night share per line."""
    alarm_type = F.col("alarm_type")
    per_driver = _drop_null_lines(alarms).groupBy("operation_line", "driver")
    per_driver = per_driver.agg(
        F.count("*").alias("alarms"),
        F.sum(severity_weight(alarm_type)).alias("weight_sum"),
        F.count("speed_kmh").alias("readings"),
        F.sum("speed_kmh").alias("reading_sum"),
        F.count_if(is_fatigue_alarm(alarm_type)).alias("fatigue_count"),
        F.count_if(is_speeding_alarm(alarm_type)).alias("speeding_count"),
        F.count_if(is_night(F.col("alarm_start_time"))).alias("night_count"),
    )
    per_line = flag_accidents(per_driver, accidents).groupBy("operation_line")
    return per_line.agg(
        F.sum("alarms").alias("alarms"),
        F.count("*").alias("drivers"),
        F.sum("has_accident").alias("drivers_with_accident"),
        F.sum("weight_sum").cast("double").alias("severity_score"),
        F.try_divide(F.sum("reading_sum"), F.sum("readings")).alias("avg_speed"),
        F.sum("fatigue_count").alias("fatigue_count"),
        F.sum("speeding_count").alias("speeding_count"),
        (F.sum("night_count") / F.sum("alarms")).alias("night_share"),
    )


def top_drivers_per_route(alarms: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers per line, ranked by their severity score on that line."""
    per_driver = _drop_null_lines(alarms).groupBy("operation_line", "driver")
    scored = per_driver.agg(F.count("*").alias("alarms"), severity_aggregate())
    ranked = get_top_n_rows(
        scored, [F.desc("severity_score"), "driver"], top_n, ["operation_line"]
    )
    return ranked.select(
        "operation_line", "place", "driver", "alarms", "severity_score"
    )


def _explode_routes(summary: DataFrame) -> DataFrame:
    return summary.withColumn("route", F.explode(split_routes(F.col("routes"))))


def _drop_null_lines(alarms: DataFrame) -> DataFrame:
    return alarms.filter(F.col("operation_line").isNotNull())
