"""Jobs for the full model stage, its three individual risk tasks, and single-model audits.

``max_training_drivers`` caps the stratified sample used to train a random forest; all drivers are still scored.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.functions.conversion import TIME_PATTERNS
from fleetrisk.functions.risk import risk_band_open
from fleetrisk.ml import classifiers, selection, tasks
from fleetrisk.ml.examples import prepare_examples, prepare_pruned_holdout_examples
from fleetrisk.ml.segments import SEGMENTS, behaviour_profiles, segment_drivers
from fleetrisk.ml.tasks import (
    ACCIDENT,
    FATIGUE,
    MAX_TRAINING_DRIVERS,
    SPEEDING,
    RiskTask,
)
from fleetrisk.operators import cleaning, features, scores, summary
from fleetrisk.plans.inputs import InputReader, ResultReader
from fleetrisk.scratch import materialize
from fleetrisk.session import run_concurrently
from fleetrisk.sources import workbooks
from fleetrisk.sources.tables import TableFolder

AUDIT_COLUMNS = ("driver", "label", "is_test", "probability")


def accident_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Select, refit and apply the best accident involvement model; write the scored summary to ``accident_risk``."""
    reader = InputReader(spark, data_dir, time_patterns)
    store = TableFolder.for_output(spark, out_dir)
    drivers = summary.detailed_summary(reader.alarms(), reader.accidents())
    result = _score_accidents(store, drivers, ACCIDENT.bounded_to(max_training_drivers))
    store.write_csv("accident_model_comparison", result.comparison)
    output_columns = [
        "driver",
        *ACCIDENT.features,
        ACCIDENT.label,
        ACCIDENT.score,
        "risk_category",
    ]
    return cleaning.select_existing_columns(result.scored, output_columns)


def fatigue_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Select, refit and apply the best model for frequent fatigue alarms; write the scores to ``fatigue_risk``."""
    store = TableFolder.for_output(spark, out_dir)
    drivers = features.build_fatigue_features(
        InputReader(spark, data_dir, time_patterns).alarms()
    )
    result = _score_behaviour(store, drivers, FATIGUE.bounded_to(max_training_drivers))
    store.write_csv("fatigue_model_comparison", result.comparison)
    return result.scored


def speeding_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Select, refit and apply the best model for frequent speeding alarms; write the scores to ``speeding_risk``."""
    store = TableFolder.for_output(spark, out_dir)
    drivers = features.build_speeding_features(InputReader(spark, data_dir).alarms())
    result = _score_behaviour(store, drivers, SPEEDING.bounded_to(max_training_drivers))
    store.write_csv("speeding_model_comparison", result.comparison)
    return result.scored


def combined_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Run the model stage: score all three risk tasks, then build the overall risk index and the model comparison.

    Reads ``driver_summary`` and ``clean_alarms`` from ``data_dir`` or ``out_dir``, including late-arriving alarms,
    and computes either from the raw tables if it is missing. Writes the three score tables, ``combined_risk`` and
    ``model_comparison.csv``.
    """
    reader = ResultReader(spark, data_dir, time_patterns, also_in=out_dir)
    store = TableFolder.for_output(spark, out_dir)
    accident_task, fatigue_task, speeding_task = (
        task.bounded_to(max_training_drivers) for task in tasks.RISK_TASKS
    )
    behaviour_features = materialize(features.build_behaviour_features(reader.alarms()))
    stored_summary = reader.stored("driver_summary")
    scoring_jobs = [
        partial(
            _score_accidents,
            store,
            stored_summary or reader.detailed_summary(),
            accident_task,
            stored_summary is not None,
        ),
        partial(
            _score_behaviour,
            store,
            behaviour_features.select(*features.FATIGUE_COLUMNS),
            fatigue_task,
        ),
        partial(
            _score_behaviour,
            store,
            behaviour_features.select(*features.SPEEDING_COLUMNS),
            speeding_task,
        ),
    ]
    results = run_concurrently(spark, scoring_jobs)
    store.write_csv(
        "model_comparison",
        selection.union_model_results(*(result.comparison for result in results)),
    )
    combined_scores = scores.join_risk_scores(
        scores.RiskScores(*(result.scored for result in results))
    )
    return store.write("combined_risk", combined_scores)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Compare four classifiers on each risk task by holdout AUC and write the results to ``model_comparison.csv``."""
    drivers, risk_tasks = _prepare_all_tasks(
        InputReader(spark, data_dir, time_patterns)
    )

    def compare_task_models(task: RiskTask) -> DataFrame:
        return selection.compare_models(
            prepare_pruned_holdout_examples(drivers, task),
            task.bounded_to(max_training_drivers),
        )

    results = run_concurrently(
        spark, [partial(compare_task_models, task) for task in risk_tasks]
    )
    return TableFolder.for_output(spark, out_dir).write_csv(
        "model_comparison", selection.union_model_results(*results)
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, time_patterns: tuple[str, ...] = TIME_PATTERNS
) -> DataFrame:
    """Fit a class-balanced logistic regression on all drivers for each risk task and return its coefficients."""
    drivers, risk_tasks = _prepare_all_tasks(
        InputReader(spark, data_dir, time_patterns)
    )
    return selection.logistic_coefficients(drivers, *risk_tasks)


def forest_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Fit only the random forest on the accident task and return its predictions for audit."""
    drivers, task = _prepare_accident_task(spark, data_dir, max_training_drivers)
    return selection.holdout_scores(
        drivers, task, classifiers.fit_random_forest
    ).select(*AUDIT_COLUMNS)


def boosting_holdout_scores(
    spark: SparkSession, data_dir: str, time_patterns: tuple[str, ...] = TIME_PATTERNS
) -> DataFrame:
    """Fit only the gradient-boosted trees on the fatigue task and return their predictions for audit."""
    drivers = features.build_fatigue_features(
        InputReader(spark, data_dir, time_patterns).alarms()
    )
    return selection.holdout_scores(
        drivers, FATIGUE, classifiers.fit_gradient_boosting
    ).select(*AUDIT_COLUMNS)


def network_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit only the neural network on the speeding task and return its predictions for audit."""
    drivers = features.build_speeding_features(InputReader(spark, data_dir).alarms())
    return selection.holdout_scores(
        drivers, SPEEDING, classifiers.fit_neural_network
    ).select(*AUDIT_COLUMNS)


def cross_validated_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folds: int = 5,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Return out-of-fold predictions for the four accident models and write their AUCs to ``cross_validation.csv``."""
    predictions = selection.cross_validate(
        *_prepare_accident_task(spark, data_dir, max_training_drivers), folds
    )
    TableFolder.for_output(spark, out_dir).write_csv(
        "cross_validation", selection.fold_aucs(predictions)
    )
    return predictions


def forward_accident_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-04-01 00:00:00",
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
    max_training_drivers: int | None = MAX_TRAINING_DRIVERS,
) -> DataFrame:
    """Predict accidents at or after ``cutoff`` using only the alarms before it, to avoid temporal leakage."""
    reader = InputReader(spark, data_dir, time_patterns)
    drivers = tasks.later_accident_drivers(
        reader.alarms(), reader.accident_times(), cutoff
    )
    task = tasks.LATER_ACCIDENT.bounded_to(max_training_drivers)
    predictions = selection.holdout_scores(
        drivers, task, classifiers.fit_baseline_forest
    )
    return predictions.select(
        "driver", "total_alarms", "label", "is_test", "probability"
    )


def rescore_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save this month's logistic speeding model, then score the drivers in next month's alarm workbooks."""
    reader = InputReader(spark, data_dir)
    store = TableFolder.for_output(spark, out_dir)
    model_path = store.path("speeding_model", extension="")
    model = classifiers.fit_logistic(
        prepare_examples(features.build_speeding_features(reader.alarms()), SPEEDING),
        SPEEDING,
    )
    model.write().overwrite().save(model_path)
    layout = workbooks.ALARM_LAYOUT
    records = workbooks.parse_workbooks(
        workbooks.spread_files(reader.workbooks(layout)), layout
    )
    next_month_alarms = cleaning.clean_alarms(
        workbooks.extract_sheet_rows(records, layout)
    )
    return store.write(
        "rescored_speeding_risk",
        score_speeding_from_saved_model(model_path, next_month_alarms),
    )


def score_speeding_from_saved_model(model_path: str, alarms: DataFrame) -> DataFrame:
    """Return each driver's features and speeding probability, using only a saved model and cleaned alarms."""
    model = PipelineModel.load(model_path)
    drivers = features.build_speeding_features(alarms).select(
        "driver", *classifiers.model_features(model)
    )
    return classifiers.score_probability(model, drivers, SPEEDING.score)


def driver_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segments: int = SEGMENTS,
    time_patterns: tuple[str, ...] = TIME_PATTERNS,
) -> DataFrame:
    """Segment drivers by behaviour for coaching; write each segment's size and means to ``segment_profiles``."""
    segmentation = segment_drivers(
        behaviour_profiles(InputReader(spark, data_dir, time_patterns).alarms()),
        segments,
    )
    TableFolder.for_output(spark, out_dir).write(
        "segment_profiles", segmentation.profiles
    )
    return segmentation.members


def _prepare_accident_task(
    spark: SparkSession, data_dir: str, max_training_drivers: int | None
) -> tuple[DataFrame, RiskTask]:
    drivers = tasks.accident_drivers(
        InputReader(spark, data_dir).summary("speed_kmh", "operation_line")
    )
    task = ACCIDENT.narrowed_to(drivers).bounded_to(max_training_drivers)
    return drivers.select("driver", *task.features, task.label), task


def _prepare_all_tasks(reader: InputReader) -> tuple[DataFrame, list[RiskTask]]:
    drivers = materialize(tasks.task_drivers(reader.alarms(), reader.accidents()))
    return drivers, [task.narrowed_to(drivers) for task in tasks.RISK_TASKS]


def _score_accidents(
    store: TableFolder,
    driver_summary: DataFrame,
    task: RiskTask,
    is_stored: bool = False,
) -> selection.TaskResult:
    """Write ``accident_risk``, replacing any baseline score and risk band in the summary with the best model's."""
    drivers = tasks.accident_drivers(driver_summary.drop("risk_score", "risk_category"))
    result = selection.fit_best_model(drivers, task.narrowed_to(drivers), is_stored)
    banded_scores = result.scored.withColumn(
        "risk_category", risk_band_open(F.col(ACCIDENT.score))
    )
    return selection.TaskResult(
        store.write("accident_risk", banded_scores), result.comparison
    )


def _score_behaviour(
    store: TableFolder, drivers: DataFrame, task: RiskTask
) -> selection.TaskResult:
    """Score drivers with the best model; write only the driver and probability to a table named ``task.label``."""
    result = selection.fit_best_model(drivers, task)
    scored_drivers = materialize(result.scored)
    store.write(task.label, scored_drivers.select("driver", task.score))
    return selection.TaskResult(scored_drivers, result.comparison)
