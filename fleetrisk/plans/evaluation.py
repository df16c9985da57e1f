"""Training preparation and model evaluation jobs. None of these jobs fits a model."""

from pyspark.sql import DataFrame, SparkSession

from fleetrisk.ml import baseline, metrics, sampling, selection, tasks, uncertainty
from fleetrisk.operators.alarm_types import DEFAULT_TYPE_LIMIT, get_first_alarm_types
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.tables import TableFolder

RUN_TASK = ("run_month", "task")
RUN_TASK_MODEL = (*RUN_TASK, "model")


def check_training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model has enough drivers, features and examples of both classes before an expensive fit."""
    reader = InputReader(spark, data_dir)
    alarms = reader.alarms()
    baseline_task = tasks.BASELINE.with_features(
        get_first_alarm_types(alarms, DEFAULT_TYPE_LIMIT)
    )
    return baseline.check_trainability(
        tasks.driver_labels(alarms, reader.accidents()),
        baseline_task,
        *tasks.RISK_TASKS
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Split drivers 70/30 into training and hold-out sets for each task, matching the model jobs."""
    return sampling.stratified_split(
        _load_task_labels(spark, data_dir), "label", ["task"], seed=seed
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-driver sample weights that balance the two classes of each task."""
    return sampling.balanced_weights(
        _load_task_labels(spark, data_dir), "label", ["task"], fixed_groups=True
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each feature for its task, as a benchmark for the models."""
    reader = InputReader(spark, data_dir)
    feature_values = tasks.feature_values(
        tasks.task_drivers(reader.alarms(), reader.accidents()), *tasks.RISK_TASKS
    )
    return metrics.roc_auc(feature_values, "value", "label", ["task", "feature"])


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and accuracy for every stored set of hold-out predictions."""
    return metrics.holdout_metrics(
        InputReader(spark, data_dir).prior_predictions(),
        "probability",
        "actual",
        RUN_TASK_MODEL,
    )


def model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``model_report.csv`` with each stored model's rounded AUC, best-model flags and one selected model per task."""
    report = selection.flag_best_model(_compute_rounded_aucs(spark, data_dir), RUN_TASK)
    return TableFolder.for_output(spark, out_dir).write_csv("model_report", report)


def pick_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model for each task in each stored run."""
    return selection.pick_best_model(_compute_rounded_aucs(spark, data_dir), RUN_TASK)


def auc_by_task_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean hold-out AUC by task and model across all stored runs."""
    return selection.auc_by_task_model(_compute_rounded_aucs(spark, data_dir))


def auc_uncertainty(
    spark: SparkSession,
    data_dir: str,
    resamples: int = uncertainty.RESAMPLES,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Estimate the uncertainty of each hold-out AUC by resampling, to check if the best model's lead is significant."""
    predictions = InputReader(spark, data_dir).prior_predictions()
    return uncertainty.auc_uncertainty(
        predictions, "probability", "actual", RUN_TASK_MODEL, resamples, seed
    )


def _load_task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = InputReader(spark, data_dir)
    return tasks.task_labels(reader.alarms(), reader.accidents())


def _compute_rounded_aucs(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = InputReader(spark, data_dir).prior_predictions()
    return metrics.roc_auc(
        predictions, "probability", "actual", RUN_TASK_MODEL, metrics.AUC_PLACES
    )
