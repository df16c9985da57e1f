"""Test that the large-dataset trainers match MLlib's models using fewer or cheaper passes over the data."""

import threading
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier

from fleetrisk.ml import classifiers, descent, kernels, moments, network, tasks
from fleetrisk.ml.examples import materialize_deterministically

TASK = replace(tasks.FATIGUE, features=("a", "b", "c"), label="y")


def create_synthetic_drivers_df(spark, num_drivers, cardinality=12):
    """Generate drivers whose probability of label 1 is a known nonlinear function of their features."""
    feature_exprs = [
        f"pmod(xxhash64(id, '{name}'), {cardinality}) / {cardinality} AS {name}"
        for name in TASK.features
    ]
    df = spark.range(num_drivers).selectExpr("string(id) AS driver", *feature_exprs)
    df = df.selectExpr("*", "0.05 + 0.5 * a * b + 1.6 * pow(c - 0.5, 2) AS chance")
    return materialize_deterministically(
        df.selectExpr("*", "int(pmod(xxhash64(driver), 1000) < 1000 * chance) AS y"),
        num_drivers,
    )


def scores(model, drivers_df):
    return (
        classifiers.score_probability(model, drivers_df)
        .toPandas()
        .sort_values("driver")
    )


@pytest.mark.parametrize(
    "fit", [classifiers.fit_random_forest, classifiers.fit_gradient_boosting]
)
def test_tree_models_avoid_per_level_scans_and_can_be_saved(spark, fit, out_dir):
    drivers_df = create_synthetic_drivers_df(spark, 20_000, 6)
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = fit(drivers_df, TASK)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 12
    scored = scores(model, drivers_df)
    assert (scored.probability - scored.chance).std() < 0.07
    model.save(out_dir)
    assert scores(PipelineModel.load(out_dir), drivers_df).equals(scored)
    assert scores(fit(drivers_df, TASK), drivers_df).equals(scored)


def test_boosting_on_cell_counts_matches_row_level_fit(spark, monkeypatch):
    drivers_df = create_synthetic_drivers_df(spark, 3000)
    gbt = GBTClassifier(maxIter=5, maxDepth=3, stepSize=0.1, seed=42)
    expected = scores(
        classifiers._fit(drivers_df, TASK, gbt), drivers_df
    ).probability.to_numpy()
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    assert scores(
        classifiers._fit(drivers_df, TASK, gbt), drivers_df
    ).probability.to_numpy() == pytest.approx(expected)


def test_forest_on_cell_counts_matches_row_level_fit_within_sampling_noise(
    spark, monkeypatch
):
    drivers_df = create_synthetic_drivers_df(spark, 3000, 4)
    expected = scores(
        classifiers.fit_random_forest(drivers_df, TASK), drivers_df
    ).probability
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    assert (
        scores(classifiers.fit_random_forest(drivers_df, TASK), drivers_df).probability
        - expected
    ).abs().mean() < 0.015


def test_baseline_forest_preserves_feature_importances(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    forest = classifiers.fit_baseline_forest(
        create_synthetic_drivers_df(spark, 300, 4), TASK
    ).stages[-1]
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)


def test_tree_predicts_mean_for_constant_features():
    weights = np.full((1, 1, 1), 8.0)
    target_sums = np.full((1, 1, 1), 2.0)
    assert (
        kernels.grow_tree(weights, target_sums, 30, 2, np.random.default_rng(0)).item()
        == 0.25
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [3, 4, 3, 2]
    rows = np.column_stack(
        [rng.normal(size=(2500, 3)), rng.integers(2, size=2500)]
    ).astype(np.float32)
    weights = rng.normal(size=39)

    def loss_and_grad(point):
        return kernels.network_sums(point, layers, rows) / len(rows)

    numerical_grad = [
        (loss_and_grad(weights + step)[0] - loss_and_grad(weights - step)[0]) / 0.02
        for step in 0.01 * np.eye(39)
    ]
    assert loss_and_grad(weights)[1:] == pytest.approx(numerical_grad, abs=1e-4)


def test_packed_network_matches_mllib_loss_and_convergence(spark, monkeypatch):
    drivers_df = create_synthetic_drivers_df(spark, 4000)
    layers = [3, 64, 32, 2]

    def fit_and_evaluate():
        model = classifiers._fit(
            drivers_df,
            TASK,
            MultilayerPerceptronClassifier(layers=layers, maxIter=20, seed=42),
        )
        scored = scores(model, drivers_df)
        return (
            model,
            scored,
            -np.log(
                np.where(scored.y, scored.probability, 1 - scored.probability)
            ).mean(),
        )

    *_, expected_loss = fit_and_evaluate()
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    model, scored, loss = fit_and_evaluate()
    rows = scored[[*TASK.features, "y"]].to_numpy(np.float32)
    assert kernels.network_sums(model.stages[-1].weights.toArray(), layers, rows)[
        0
    ] / 4000 == pytest.approx(loss, 1e-5)
    assert loss == pytest.approx(expected_loss, abs=0.003)


def test_network_fit_avoids_per_iteration_scans_and_is_deterministic(spark):
    drivers_df = create_synthetic_drivers_df(spark, 20_000)
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = classifiers.fit_neural_network(drivers_df, TASK)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) <= 100
    scored = scores(model, drivers_df)
    assert (scored.probability - scored.chance).std() < 0.03
    assert scores(classifiers.fit_neural_network(drivers_df, TASK), drivers_df).equals(
        scored
    )


def test_cell_points_match_full_dataset_loss_and_gradient(spark, monkeypatch):
    monkeypatch.setattr(moments, "CELLS_PER_CLASS", 8**3)
    drivers_df = create_synthetic_drivers_df(spark, 20_000, 100_000)
    layers = [3, 4, 3, 2]
    rows = drivers_df.select(*TASK.features, "y").toPandas().to_numpy(np.float32)
    edges = moments.cell_edges(
        spark.sparkContext.parallelize([(0, rows), (1, rows[:0])], 2), 3
    )
    points, counts = moments.cell_points(
        drivers_df.withColumnRenamed("y", "label"), list(TASK.features), edges
    )
    weights = np.random.default_rng(0).normal(size=39)
    assert len(points) <= 12 * 8**3 and counts.sum() == pytest.approx(20_000)
    expected = kernels.network_sums(weights, layers, rows) / 20_000
    assert kernels.network_sums(
        weights, layers, points, counts
    ) / 20_000 == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("curvature", [0.0, 1.0])
def test_optimizer_falls_back_to_exact_loss_when_surrogate_is_inaccurate(
    spark, curvature
):
    scales = np.linspace(10, 1000, 50)

    def exact_loss(point):
        return scales @ point**2 / 2, scales * point

    def surrogate_loss(point):
        return curvature * point @ point / 2, curvature * point

    initial_state = descent.init_optimizer(exact_loss, np.ones(50), 1e-6)
    final_state = network._minimise(
        spark.sparkContext, exact_loss, surrogate_loss, initial_state, 25
    )
    assert (
        final_state.point.tolist()
        == descent.run_optimizer(exact_loss, initial_state, 25).point.tolist()
    )


def test_accepted_surrogate_rounds_match_single_optimizer_run(spark):
    scales = np.geomspace(1, 1e5, 200)

    def loss(point):
        return scales @ point**2 / 2, scales * point

    initial_state = descent.init_optimizer(loss, np.ones(200), 1e-12)
    final_state = network._minimise(spark.sparkContext, loss, loss, initial_state, 45)
    assert final_state.point == pytest.approx(
        descent.run_optimizer(loss, initial_state, 45).point, abs=1e-9
    )


@pytest.mark.parametrize("drivers", [1, 17_001])
def test_multithreaded_gradient_is_bit_identical_to_single_threaded(
    monkeypatch, drivers
):
    rng = np.random.default_rng(0)
    layers = [3, 4, 3, 2]
    rows = np.column_stack(
        [rng.normal(size=(drivers, 3)), rng.integers(2, size=drivers)]
    ).astype(np.float32)
    weights = rng.normal(size=39)
    counts = rng.random(drivers, np.float32)
    expected = kernels.network_sums(weights, layers, rows, counts)
    original_block_sums = kernels._block_sums
    barrier = threading.Barrier(4, timeout=30)

    def block_sums_with_barrier(*args):
        barrier.wait()
        return original_block_sums(*args)

    monkeypatch.setattr(kernels, "_block_sums", block_sums_with_barrier)
    assert (
        kernels.network_sums(weights, layers, rows, counts, threads=4).tolist()
        == expected.tolist()
    )
