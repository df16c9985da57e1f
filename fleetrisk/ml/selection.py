"""Model selection: compare the candidate classifiers, pick the best and score drivers with it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.ml.classifiers import CANDIDATES, Fit, fit_logistic, score_probability
from fleetrisk.ml.examples import (
    materialize_deterministically,
    validate_class_sizes,
    prepare_fold_examples,
    prepare_holdout_examples,
    prepare_pruned_holdout_examples,
)
from fleetrisk.ml.metrics import AUC_PLACES, roc_auc
from fleetrisk.ml.tasks import RiskTask
from fleetrisk.scratch import materialize
from fleetrisk.session import run_concurrently
from fleetrisk.sources.literals import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TaskResult:
    """All drivers scored by the best model, and the comparison used to select that model."""

    scored: DataFrame
    comparison: DataFrame


def flag_best_model(results: DataFrame, by: Sequence[str] = ("task",)) -> DataFrame:
    """Add ``is_best`` for every model with its group's highest ``auc``, and ``is_chosen`` for the first of those."""
    window = Window.partitionBy(*by)
    candidate_order = F.array_position(F.lit(list(CANDIDATES)), F.col("model"))
    is_best = F.coalesce(F.col("auc") == F.max("auc").over(window), F.lit(False))
    is_first = (
        F.row_number().over(window.orderBy(F.desc_nulls_last("auc"), candidate_order))
        == 1
    )
    return results.withColumns({"is_best": is_best, "is_chosen": is_best & is_first})


def pick_best_model(results: DataFrame, by: Sequence[str] = ("task",)) -> DataFrame:
    """Return the row of the best model in each group, breaking ties by candidate order."""
    return flag_best_model(results, by).filter("is_chosen").select(*results.columns)


def union_model_results(*results: DataFrame) -> DataFrame:
    """Union the results of several tasks, models or folds by column name."""
    return reduce(DataFrame.unionByName, results)


def auc_by_task_model(results: DataFrame) -> DataFrame:
    """Pivot the results to one row per task and one mean ``auc`` column per candidate."""
    means = [
        F.avg(F.when(F.col("model") == name, F.col("auc"))).alias(
            name.lower().replace(" ", "_")
        )
        for name in CANDIDATES
    ]
    return results.groupBy("task").agg(*means)


def compare_models(examples: DataFrame, task: RiskTask) -> DataFrame:
    """Fit every candidate on the same training set and return its rounded hold-out ``auc`` and ``is_best`` flag."""
    spark = examples.sparkSession
    is_test = F.col("is_test")
    predictions = run_concurrently(
        spark,
        [
            partial(_predict_holdout, examples, task, name, is_test)
            for name in CANDIDATES
        ],
    )
    results = roc_auc(
        union_model_results(*predictions),
        "probability",
        task.label,
        ["model"],
        AUC_PLACES,
    )
    aucs = dict(results.take(len(CANDIDATES)))
    log.info("%s: hold-out AUC %s", task.name, aucs)
    rows = [(task.name, name, aucs[name]) for name in CANDIDATES]
    return flag_best_model(
        create_local_dataframe(spark, rows, "task string, model string, auc double")
    ).drop("is_chosen")


def fit_best_model(
    drivers: DataFrame, task: RiskTask, is_materialized: bool = False
) -> TaskResult:
    """Compare the candidates, refit the best on all drivers and score them with it.

    The scores are in-sample; only the comparison measures out-of-sample performance.
    ``drivers`` is read several times, so it is materialized first unless ``is_materialized`` marks it as file-backed.
    """
    drivers = drivers if is_materialized else materialize(drivers)
    examples = prepare_pruned_holdout_examples(drivers, task)
    comparison = compare_models(examples, task)
    best_model_name = pick_best_model(comparison).first().model
    log.info("%s: refitting %s on all drivers", task.name, best_model_name)
    model = CANDIDATES[best_model_name](examples, task)
    return TaskResult(
        score_probability(
            model, drivers.filter(F.col(task.label).isNotNull()), task.score
        ),
        comparison,
    )


def holdout_scores(drivers: DataFrame, task: RiskTask, fit: Fit) -> DataFrame:
    """Fit one model on the training split and return every driver with ``label``, ``is_test`` and ``probability``."""
    examples = prepare_holdout_examples(drivers, task)
    model = fit(examples.filter(~F.col("is_test")), task)
    return score_probability(model, examples).withColumnRenamed(task.label, "label")


def cross_validate(drivers: DataFrame, task: RiskTask, num_folds: int) -> DataFrame:
    """Return the out-of-fold ``probability`` for every candidate and driver."""
    examples = prepare_fold_examples(drivers, task, num_folds)
    fit_jobs = [
        partial(
            _predict_holdout,
            examples,
            task,
            name,
            F.col("fold") == fold,
            "driver",
            "fold",
        )
        for name in reversed(CANDIDATES)
        for fold in range(num_folds)
    ]
    predictions = union_model_results(*run_concurrently(drivers.sparkSession, fit_jobs))
    return predictions.select(
        "model", "driver", F.col(task.label).alias("label"), "fold", "probability"
    )


def fold_aucs(predictions: DataFrame) -> DataFrame:
    """Compute the ``auc`` per model and fold, with each model's mean and sample standard deviation across folds."""
    window = Window.partitionBy("model")
    aucs = roc_auc(predictions, "probability", "label", ["model", "fold"])
    return aucs.withColumns(
        {
            "mean_auc": F.avg("auc").over(window),
            "std_auc": F.stddev_samp("auc").over(window),
        }
    )


def logistic_coefficients(drivers: DataFrame, *tasks: RiskTask) -> DataFrame:
    """Fit a logistic regression per task on all materialized drivers and return its intercept and coefficients."""
    spark = drivers.sparkSession
    class_sizes = validate_class_sizes(drivers, tasks)
    examples = materialize_deterministically(drivers, class_sizes[0].drivers)
    models = run_concurrently(
        spark,
        [partial(fit_logistic, examples, *args) for args in zip(tasks, class_sizes)],
    )
    rows = []
    for task, model in zip(tasks, models):
        logistic = model.stages[-1]
        terms = zip(
            ("intercept", *task.features),
            (logistic.intercept, *logistic.coefficients.toArray()),
        )
        rows += [(task.name, term, float(coefficient)) for term, coefficient in terms]
    return create_local_dataframe(
        spark, rows, "task string, term string, coefficient double"
    )


def _predict_holdout(
    examples: DataFrame, task: RiskTask, name: str, is_unseen: Column, *kept: str
) -> DataFrame:
    """Fit one candidate and materialize its hold-out predictions so that the model can be released."""
    model = CANDIDATES[name](examples.filter(~is_unseen), task)
    # Scoring, unlike fitting, is partition-independent, and starting a Python task costs thousands of predictions.
    holdout = examples.filter(is_unseen).coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    scored = score_probability(model, holdout)
    return materialize(
        scored.select(F.lit(name).alias("model"), *kept, task.label, "probability")
    )
