"""End-to-end monthly pipeline: analysis, risk models and reports."""

import logging
import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.errors import InputError
from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.functions.risk import OPEN_BANDS
from fleetrisk.ml.selection import auc_by_task_model
from fleetrisk.ml.tasks import MAX_TRAINING_DRIVERS
from fleetrisk.operators.filters import AccidentMode
from fleetrisk.operators.scores import LEADERBOARD_SIZE, join_driver_ranks
from fleetrisk.plans.alarm_types import alarm_type_report, write_alarm_type_report
from fleetrisk.plans.analysis import analysis_run
from fleetrisk.plans.fleet import driver_report, write_fleet_report
from fleetrisk.plans.inputs import ResultReader
from fleetrisk.plans.models import combined_risk
from fleetrisk.plans.scores import risk_report, write_risk_report
from fleetrisk.session import run_concurrently
from fleetrisk.sources.files import is_same_path, path_exists
from fleetrisk.sources.literals import create_local_dataframe
from fleetrisk.sources.tables import TableFolder

log = logging.getLogger(__name__)

# Main output tables of each stage, in execution order.
STAGE_TABLES = {
    "analysis": ("clean_alarms", "clean_accidents", "driver_summary"),
    "models": (
        "accident_risk",
        "fatigue_risk",
        "speeding_risk",
        "combined_risk",
        "model_comparison",
    ),
    "reports": ("alarm_type_report", "fleet_kpis", "top_drivers"),
}
RUN_LOG_SCHEMA = "stage string, outcome string, seconds double, error string"
COMPARISON_SCHEMA = "task string, model string, auc double, is_best boolean"


class StageFailed(RuntimeError):
    """Raised when a stage of the monthly run fails. Downstream stages are not started."""


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = False,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Run analysis, models and reports in order, and return the row count of each main output table.

    Each stage reads the upstream outputs and fully overwrites its own tables, so an interrupted run is safe to
    restart. ``resume`` skips the stages marked as succeeded in ``run_log`` and assumes the input is unchanged.
    The first failure is recorded in ``run_log`` and raised as ``StageFailed``.
    """
    TableFolder(spark, data_dir).require("alarms", "accidents")
    store = TableFolder.for_output(spark, out_dir)
    stages = {
        "analysis": partial(
            analysis_run,
            spark,
            data_dir,
            store.root,
            time_patterns,
            max_training_drivers,
        ),
        "models": partial(
            combined_risk,
            spark,
            store.root,
            store.root,
            max_training_drivers=max_training_drivers,
        ),
        "reports": partial(run_report_stage, store),
    }
    outcomes = _read_succeeded_stages(store) if resume else {}
    _write_run_log(store, outcomes)
    for stage in [name for name in stages if name not in outcomes]:
        start_time = time.monotonic()
        try:
            stages[stage]()
        except Exception as error:
            outcomes[stage] = (
                "failed",
                time.monotonic() - start_time,
                f"{type(error).__name__}: {error}",
            )
            _write_run_log(store, outcomes)
            raise StageFailed(f"the {stage} stage failed: {error}") from error
        outcomes[stage] = ("succeeded", time.monotonic() - start_time, None)
        log.info("the %s stage succeeded in %.1f s", stage, outcomes[stage][1])
        _write_run_log(store, outcomes)
    row_counts = (
        _row_count(store, stage, name)
        for stage, table_names in STAGE_TABLES.items()
        for name in table_names
    )
    return reduce(DataFrame.union, row_counts)


def build_report_from_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    least_alarms: int | None = None,
    most_alarms: int | None = None,
    accident_mode: str = AccidentMode.ALL.value,
    routes: tuple[str, ...] = (),
    sorted_by: str = "total_alarms",
    places: int = 10,
    bands: tuple[str, ...] = OPEN_BANDS.labels,
) -> DataFrame:
    """Write the full report for a completed run with the given filters; return each driver's scores and ranks.

    ``data_dir`` is the output directory of ``monthly_run``. Its tables are never modified: if it is also ``out_dir``,
    the report is written to a ``report`` subdirectory. The pipeline is run first only if ``data_dir`` contains raw
    alarms and no run output, in which case it writes to ``run`` under ``out_dir``. Only the summary is required; any
    other missing table is logged and its section of the report is left empty.

    The driver filters, ``sorted_by`` and ``places`` affect only the driver metrics and ``alarms_place``.
    ``bands`` affects only the accident leaderboard and its histogram and density curve.
    """
    reader = ResultReader(spark, data_dir)
    store = TableFolder.for_output(spark, out_dir)
    if is_same_path(spark, data_dir, store.root):
        store = TableFolder(spark, store.path("report", extension=""))
    if reader.folder.has("alarms") and not any(
        map(reader.folder.has, ("run_log", "driver_summary"))
    ):
        reader = ResultReader(spark, store.path("run", extension=""))
        monthly_run(spark, data_dir, reader.folder.root)
    summary = reader.stored("driver_summary")
    if summary is None:
        raise InputError(f"missing input: {reader.folder.path('driver_summary')}")

    scores = reader.own_scores(optional=True)
    report_args = (least_alarms, most_alarms, accident_mode, routes, places)
    report_jobs = [
        partial(
            write_risk_report,
            store,
            scores,
            summary.filter("has_accident = 1"),
            bands,
            LEADERBOARD_SIZE,
        ),
        partial(
            driver_report,
            spark,
            reader.folder.root,
            store.root,
            *report_args,
            sorted_by=(sorted_by,),
        ),
        partial(write_alarm_type_report, store, reader.stored("clean_alarms")),
        partial(_write_model_report, store, reader.folder),
    ]
    leaderboards, *_ = run_concurrently(spark, report_jobs)
    return join_driver_ranks(
        summary, scores, store.read("driver_report_top_drivers"), leaderboards
    )


def run_report_stage(store: TableFolder) -> None:
    """Write the alarm type, driver, risk and model reports from the current run's output tables."""
    model_aucs = auc_by_task_model(
        store.read_csv("model_comparison", COMPARISON_SCHEMA)
    )
    report_jobs = [
        partial(alarm_type_report, store.spark, store.root, store.root),
        partial(write_fleet_report, store, store.read("driver_summary")),
        partial(risk_report, store.spark, store.root, store.root),
        partial(store.write, "auc_by_task_model", model_aucs),
    ]
    run_concurrently(store.spark, report_jobs)


def _write_model_report(store: TableFolder, run: TableFolder) -> None:
    if path_exists(run.spark, run.path("model_comparison", ".csv")):
        comparison = run.read_csv("model_comparison", COMPARISON_SCHEMA)
    else:
        log.warning(
            "%s is missing and is treated as empty",
            run.path("model_comparison", ".csv"),
        )
        comparison = create_local_dataframe(run.spark, [], COMPARISON_SCHEMA)
    store.write(
        "auc_by_task_model",
        auc_by_task_model(store.write_csv("model_comparison", comparison)),
    )


def _read_succeeded_stages(store: TableFolder) -> dict[str, tuple]:
    succeeded_stages = store.read_optional("run_log", RUN_LOG_SCHEMA).filter(
        F.col("outcome") == "succeeded"
    )
    return {row.stage: row[1:] for row in succeeded_stages.take(len(STAGE_TABLES))}


def _write_run_log(store: TableFolder, outcomes: dict[str, tuple]) -> None:
    rows = [
        (stage, *outcomes.get(stage, ("not run", None, None))) for stage in STAGE_TABLES
    ]
    store.write(
        "run_log", create_local_dataframe(store.spark, rows, RUN_LOG_SCHEMA).coalesce(1)
    )


def _row_count(store: TableFolder, stage: str, name: str) -> DataFrame:
    df = (
        store.read_csv(name, COMPARISON_SCHEMA)
        if name == "model_comparison"
        else store.read(name)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
    )
