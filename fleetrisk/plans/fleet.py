"""Driver report jobs: KPIs, rankings and distributions computed from the driver summary.

``data_dir`` holds either raw tables or the output of a completed run, in which case only the stored summary is read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.routes import is_on_any_route
from fleetrisk.operators import distributions, features, filters, kpis, ranking
from fleetrisk.operators.alarm_types import get_type_columns
from fleetrisk.operators.cleaning import get_existing_columns, select_existing_columns
from fleetrisk.operators.routes import get_distinct_routes
from fleetrisk.plans.inputs import ResultReader
from fleetrisk.sources.tables import TableFolder

REPORT_COLUMNS = ("driver", "total_alarms", "has_accident", "avg_speed", "routes")


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total drivers, drivers with an accident and mean alarm count for each accident filter mode."""
    return kpis.compute_kpis_by_accident_mode(ResultReader(spark, data_dir).summary())


def top_drivers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top drivers by total alarms and by average speed, with their accident flags."""
    return ranking.top_drivers(
        ResultReader(spark, data_dir).summary("speed_kmh"), places=places
    )


def total_alarms_histogram(
    spark: SparkSession,
    data_dir: str,
    least_alarms: int | None = None,
    most_alarms: int | None = None,
) -> DataFrame:
    """Compute the histogram of total alarms per driver, optionally filtered to an alarm count range."""
    alarm_totals = ResultReader(spark, data_dir).alarm_totals()
    return kpis.total_alarms_histogram(alarm_totals, least_alarms, most_alarms)


def total_alarms_density(
    spark: SparkSession,
    data_dir: str,
    least_alarms: int | None = None,
    most_alarms: int | None = None,
) -> DataFrame:
    """Compute the kernel density curve that overlays the histogram of total alarms per driver."""
    alarm_totals = ResultReader(spark, data_dir).alarm_totals()
    return kpis.total_alarms_density(alarm_totals, least_alarms, most_alarms)


def alarms_by_accident_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of total alarms for drivers with and without an accident."""
    return distributions.compute_box_stats(
        ResultReader(spark, data_dir).summary(), "total_alarms", ["has_accident"]
    )


def alarms_by_accident_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers whose total alarms are IQR outliers among drivers with the same accident flag."""
    return distributions.find_iqr_outliers(
        ResultReader(spark, data_dir).summary(), "total_alarms", ["has_accident"]
    )


def speed_vs_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per driver for the scatter plot of average speed against total alarms."""
    return kpis.speed_vs_alarms(ResultReader(spark, data_dir).summary("speed_kmh"))


def speed_vs_alarms_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of average speed and total alarms, grouped by accident flag."""
    return kpis.speed_vs_alarms_grid(ResultReader(spark, data_dir).summary("speed_kmh"))


def driver_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    least_alarms: int | None = None,
    most_alarms: int | None = None,
    accident_mode: str = filters.AccidentMode.ALL.value,
    routes: tuple[str, ...] = (),
    places: int = 10,
    sorted_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write the drivers that match the alarm range, accident and route filters, along with their report tables.

    An omitted filter keeps all rows. ``untrimmed_match`` flags drivers that also match when ``routes`` is split on
    commas without trimming, which helps reconcile the report with spreadsheets that filter that way.
    """
    drivers = select_existing_columns(
        ResultReader(spark, data_dir).summary("speed_kmh", "operation_line"),
        REPORT_COLUMNS,
    )
    drivers = filters.filter_alarm_range(drivers, least_alarms, most_alarms)
    drivers = filters.filter_routes(
        filters.filter_accident(drivers, accident_mode), routes
    )
    untrimmed_match = (
        is_on_any_route(F.col("routes"), list(routes), trim=False)
        if routes
        else F.lit(False)
    )
    store = TableFolder.for_output(spark, out_dir)
    drivers = store.write(
        "driver_report", drivers.withColumn("untrimmed_match", untrimmed_match)
    )
    tables = {
        "kpis": kpis.fleet_kpis(drivers),
        **_build_driver_report_tables(drivers, places, sorted_by),
    }
    store.write_all({f"driver_report_{name}": table for name, table in tables.items()})
    return drivers


def write_fleet_report(store: TableFolder, summary: DataFrame) -> None:
    """Write the fleet-wide report tables, plus the feature ranges and routes used as filter options."""
    feature_columns = [
        *get_existing_columns(summary, features.ENGINEERED_FEATURES),
        *get_type_columns(summary),
    ]
    tables = {
        "fleet_kpis": kpis.compute_kpis_by_accident_mode(summary),
        "feature_ranges": features.compute_column_ranges(summary, feature_columns),
        **_build_driver_report_tables(summary),
    }
    if "routes" in summary.columns:
        tables["route_choices"] = get_distinct_routes(summary)
    store.write_all(tables)


def _build_driver_report_tables(
    drivers: DataFrame, places: int = 10, sorted_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the ranking and distribution tables for the given summary rows, keyed by table name."""
    tables = {
        "top_drivers": ranking.top_drivers(drivers, sorted_by, places),
        "total_alarms_histogram": kpis.total_alarms_histogram(drivers),
        "total_alarms_density": kpis.total_alarms_density(drivers),
        "alarms_by_accident_box": distributions.compute_box_stats(
            drivers, "total_alarms", ["has_accident"]
        ),
    }
    if "avg_speed" in drivers.columns:
        tables["speed_vs_alarms"] = kpis.speed_vs_alarms(drivers)
    return tables
