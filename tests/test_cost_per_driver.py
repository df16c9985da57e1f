"""Test that per-driver steps in model jobs avoid expensive operations and match the reference implementations."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fleetrisk.functions.numbers import STABLE_PLACES, stable
from fleetrisk.ml import classifiers, grid_trees, kernels, moments
from tests.test_large_fits import TASK, create_synthetic_drivers_df


def test_large_fit_does_not_checkpoint_training_data(spark, monkeypatch):
    drivers_df = create_synthetic_drivers_df(spark, 300, 4)
    checkpoint_calls = []
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    monkeypatch.setattr(
        type(drivers_df),
        "checkpoint",
        lambda table: checkpoint_calls.append(table.columns) or table,
    )
    classifiers.fit_gradient_boosting(drivers_df, TASK)
    assert checkpoint_calls == []


def test_stable_is_bit_identical_to_decimal_rounding(spark):
    rng = np.random.default_rng(0)
    wide_range_values = rng.random(50_000) * 10.0 ** rng.integers(-12, 20, 50_000)
    ties = (np.floor(10 ** rng.uniform(-1, 16, 20_000)) + 0.5) / 10**STABLE_PLACES
    near_ties = [ties + ulps * np.spacing(ties) for ulps in (-12, -6, -1, 0, 1, 6, 12)]
    values = np.concatenate(
        [wide_range_values, *near_ties, [0, 5e-324, 1.7e308, math.inf, math.nan]]
    )
    df = spark.createDataFrame(
        pa.table({"value": pa.array([*values, *-values, None], pa.float64())})
    )
    actual = stable(F.col("value")).cast("string")
    expected = F.round("value", STABLE_PLACES).cast("string")
    assert df.filter(~actual.eqNullSafe(expected)).take(3) == []


def test_stable_skips_decimal_rounding_for_typical_values(spark, monkeypatch):
    monkeypatch.setattr(F, "round", lambda value, places: F.lit(None))
    assert spark.range(1000).filter(stable(F.col("id") / 7).isNull()).count() == 0


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    edges = [-1e-7, 0.1 + 0.2, 1e22, math.inf]
    values = [
        math.nextafter(edge, direction)
        for edge in edges
        for direction in (-math.inf, edge, math.inf)
    ]
    df = spark.createDataFrame(pa.table({"top speed": values}))
    cells = df.select(grid_trees.grid_cell_index(["top speed"], [edges])).collect()
    assert [cell for (cell,) in cells] == np.searchsorted(edges, values).tolist()


def fit_short_network(drivers, task):
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=[3, 64, 32, 2], maxIter=5, seed=42
    )
    return classifiers._fit(drivers, task, scaler, mlp)


def plan_has_udf(table):
    return "UDF(" in table._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fit", [fit_short_network, classifiers.fit_gradient_boosting])
def test_scoring_avoids_vector_udfs_and_matches_pipeline(
    spark, monkeypatch, fit, out_dir
):
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    drivers_df = create_synthetic_drivers_df(spark, 2500, 8).withColumn("c", F.lit(3.0))
    fit(drivers_df, TASK).save(out_dir)
    model = PipelineModel.load(out_dir)
    scored_df = classifiers.score_probability(model, drivers_df)
    expected_df = model.transform(drivers_df).select(
        "driver", vector_to_array(F.col("probability"))[1]
    )
    assert plan_has_udf(expected_df) and not plan_has_udf(scored_df)
    assert dict(scored_df.select("driver", "probability").collect()) == pytest.approx(
        dict(expected_df.collect()), abs=1e-14
    )


def test_network_score_is_independent_of_batch_position():
    rng = np.random.default_rng(0)
    layers = [3, 64, 32, 2]
    weights = rng.normal(size=2402)
    features = rng.normal(size=(3, 1))
    batch_scores = [
        kernels.network_chances(weights, layers, features.repeat(size, axis=1))
        for size in (0, 1, 7, 4003)
    ]
    assert len(set(np.concatenate(batch_scores))) == 1


def test_network_trains_on_scaled_features_without_assembling_vectors(
    spark, monkeypatch
):
    drivers_df = create_synthetic_drivers_df(spark, 500, 8).withColumn("c", F.lit(3.0))
    cell_points = moments.cell_points
    captured_dfs = []
    monkeypatch.setattr(classifiers, "MANY_DRIVERS", 0)
    monkeypatch.setattr(
        moments,
        "cell_points",
        lambda table, *args: captured_dfs.append(table) or cell_points(table, *args),
    )
    scaled_df = (
        fit_short_network(drivers_df, TASK)
        .transform(drivers_df)
        .select(vector_to_array(F.col("scaled"), "float32"))
    )
    (training_df,) = captured_dfs
    assert not plan_has_udf(training_df)
    assert [list(row) for row in training_df.drop("label").collect()] == [
        values for (values,) in scaled_df.collect()
    ]
