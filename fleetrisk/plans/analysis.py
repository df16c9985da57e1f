"""The analysis stage: cleaning, the driver summary and the baseline random forest for accident risk.

``max_training_drivers`` caps the size of the stratified training sample; all drivers are still scored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.functions.risk import CLOSED_BANDS
from fleetrisk.ml import baseline, metrics
from fleetrisk.ml.tasks import MAX_TRAINING_DRIVERS
from fleetrisk.operators import kpis, scores, summary
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.tables import TableFolder


def baseline_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the baseline features and label, and write ``baseline_type_legend`` to map count columns to alarm types."""
    drivers = _build_feature_summary(spark, data_dir)
    TableFolder.for_output(spark, out_dir).write(
        "baseline_type_legend", baseline.baseline_type_legend(drivers)
    )
    return baseline.baseline_features(drivers)


def baseline_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Fit the baseline model and write each driver's risk score and band to ``baseline_risk``.

    Both are null if there is too little data to train. Also writes the holdout metrics, driver counts per band,
    highest-risk drivers and feature importances.
    """
    reader = InputReader(spark, data_dir, time_patterns)
    store = TableFolder.for_output(spark, out_dir)
    result = baseline.baseline_risk(
        summary.detailed_summary(reader.alarms(), reader.accidents()),
        max_training_drivers,
    )
    scored = _store_baseline(store, result)
    if not result.trained:
        scored = store.write("baseline_risk", scored)
    return scored.select(
        "driver",
        "total_alarms",
        "has_accident",
        "is_test",
        "risk_score",
        "risk_category",
    )


def baseline_feature_importance(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Return the baseline model's top ``places`` features by importance."""
    result = baseline.baseline_risk(
        _build_feature_summary(spark, data_dir), max_training_drivers
    )
    return result.importances.filter(F.col("place") <= places)


def baseline_holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Compute the baseline model's AUC and accuracy on the training and holdout sets to check for overfitting."""
    result = baseline.baseline_risk(
        _build_feature_summary(spark, data_dir), max_training_drivers
    )
    return _compute_metrics_by_split(result.scored)


def analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
    sample_rows: int | None = None,
) -> DataFrame:
    """Run the analysis stage and return the run summary.

    Writes ``clean_alarms``, ``clean_accidents`` and ``driver_summary``. If there is enough data to train the baseline
    model, the driver summary includes its scores and the ``baseline_risk`` job's tables are written too. Setting
    ``sample_rows`` does a trial run on the first rows of the export and writes to a separate ``sample`` folder, which
    the reports can then use as input.
    """
    reader = InputReader(spark, data_dir, time_patterns)
    store = TableFolder.for_output(spark, out_dir)
    reader.folder.require("alarms", "accidents")
    alarms = reader.alarms()
    if sample_rows is not None:
        alarms = reader.sample_alarms(sample_rows)
        store = TableFolder(spark, store.path("sample", extension=""))
    cleaned = store.write_all(
        {"clean_alarms": alarms, "clean_accidents": reader.accidents()}
    )
    drivers = summary.detailed_summary(
        cleaned["clean_alarms"], cleaned["clean_accidents"]
    )
    result = baseline.baseline_risk(drivers, max_training_drivers)
    scored = _store_baseline(store, result)
    drivers = (
        scored.drop("is_test") if result.trained else scored.drop(*baseline.SCORE_TYPES)
    )
    return kpis.build_run_summary(
        store.write("driver_summary", drivers), cleaned["clean_accidents"]
    )


def _build_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary for jobs that do not write it, omitting the routes and hourly counts that the model ignores."""
    reader = InputReader(spark, data_dir)
    return summary.detailed_summary(
        reader.alarms().drop("operation_line"), reader.accidents(), time_column=None
    )


def _compute_metrics_by_split(scored: DataFrame) -> DataFrame:
    with_split = scored.filter(F.col("is_test").isNotNull())
    return metrics.holdout_metrics(
        with_split, "risk_score", "has_accident", ["is_test"]
    )


def _store_baseline(store: TableFolder, result: baseline.BaselineResult) -> DataFrame:
    """Write a trained model's output tables and return the scored summary.

    If no model was trained, truncate any tables from a previous run so stale results are not mistaken for current ones.
    """
    scored = (
        store.write("baseline_risk", result.scored) if result.trained else result.scored
    )
    reports = {
        "baseline_feature_importance": result.importances,
        "baseline_metrics": _compute_metrics_by_split(scored),
        "baseline_bands": scores.compute_risk_distribution(scored, [CLOSED_BANDS]),
        "top_at_risk": scores.top_at_risk(scored),
    }
    if not result.trained:
        tables = {"baseline_risk": scored, **reports}
        reports = {
            name: table.filter("false")
            for name, table in tables.items()
            if store.has(name)
        }
    store.write_all(reports)
    return scored
