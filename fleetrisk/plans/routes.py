"""Safety metrics by route and operation line."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.operators import pace, routes
from fleetrisk.plans.inputs import ResultReader


def route_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes available in the driver report's route filter."""
    reader = ResultReader(spark, data_dir)
    summary = reader.stored("driver_summary")
    return (
        routes.get_distinct_routes(summary)
        if summary
        else routes.get_routes_from_alarms(reader.alarms())
    )


def route_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the driver report's KPIs for each combination of a single route and an accident filter."""
    return routes.route_kpis(ResultReader(spark, data_dir).summary("operation_line"))


def route_scorecard(
    spark: SparkSession, data_dir: str, time_patterns: tuple[str, ...] = TIME_PATTERNS
) -> DataFrame:
    """Aggregate safety metrics per operation line to distinguish route risk from driver risk."""
    reader = ResultReader(spark, data_dir, time_patterns)
    return routes.route_scorecard(reader.alarms(), reader.accidents())


def top_drivers_per_route(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top drivers for each operation line, ranked by their alarm severity on that line."""
    return routes.top_drivers_per_route(ResultReader(spark, data_dir).alarms(), places)


def route_adjusted_speed(
    spark: SparkSession, data_dir: str, penalty: float = pace.PENALTY
) -> DataFrame:
    """Separate driver effects from route effects on speed, so that drivers can be ranked fairly."""
    return pace.route_adjusted_speed(ResultReader(spark, data_dir).alarms(), penalty)
