"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from fleetrisk.cli import discover_jobs
from fleetrisk.functions.alarms import SEVERITY_WEIGHTS
from fleetrisk.operators import joins, ranking
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    session_settings,
    get_sql_by_job,
)

# Simulate cluster-scale data, where tables are too large to broadcast and shuffle partitions too large to coalesce.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
LAZY_JOBS = [
    name
    for name in get_sql_by_job()
    if "out_dir" not in inspect.signature(discover_jobs()[name]).parameters
]


@pytest.fixture
def plan_of(spark, small_data, capsys, monkeypatch):
    """Return a function that captures the physical plans of a job's result and its intermediate checkpoints."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    monkeypatch.setattr(
        dataframe_class,
        "checkpoint",
        lambda df: df.explain() or original_checkpoint(df),
    )

    def capture_plans(name):
        with session_settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            discover_jobs()[name](spark, small_data).explain()
        return capsys.readouterr().out

    return capture_plans


def find_alarm_scan_schemas(plan):
    return re.findall(
        r"FileScan parquet .*/alarms\.parquet.*ReadSchema: struct<(.*)>", plan
    )


@pytest.mark.parametrize("name", [*LAZY_JOBS, "stratified_split", "score_densities"])
def test_plan_has_no_cross_joins_python_udfs_or_repeated_alarm_scans(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert len(find_alarm_scan_schemas(plan)) <= 1


def test_scans_prune_unused_columns(plan_of):
    assert find_alarm_scan_schemas(plan_of("fleet_kpis")) == ["driver:string"]
    assert find_alarm_scan_schemas(plan_of("balanced_weights")) == [
        "driver:string,alarm_type:string"
    ]


@pytest.mark.parametrize(
    "name",
    ["fleet_kpis", "driver_accident_rows", "score_backtest", "alarms_before_accident"],
)
def test_accident_join_prunes_narrative_column(plan_of, name):
    assert "narrative" not in plan_of(name)


def test_frequent_sources_uses_partial_aggregation_without_coalesce(plan_of):
    plan = plan_of("approx_frequent_sources")
    assert (
        "Coalesce" not in plan
        and "partial_count" in plan
        and len(find_alarm_scan_schemas(plan)) == 1
    )


def test_stored_summary_scans_alarms_twice(plan_of, written_plans):
    assert (
        len(
            find_alarm_scan_schemas(
                plan_of("driver_summary") + "".join(written_plans.values())
            )
        )
        == 2
    )


def test_summary_does_not_shuffle_partial_collect_list(plan_of):
    plan_lines = plan_of("driver_summary").splitlines()
    (collect_list_index,) = [
        index for index, line in enumerate(plan_lines) if "partial_collect_list" in line
    ]
    assert "Exchange" not in plan_lines[collect_list_index - 1]
    assert any(
        "partial_count" in line and "operation_line" in line
        for line in plan_lines[collect_list_index:]
    )


def test_summary_is_not_shuffled_after_checkpoint(plan_of, written_plans):
    plan_of("driver_summary")
    (write_plan,) = written_plans.values()
    assert "Exchange" not in write_plan


def test_weighted_type_counts_share_partial_aggregation_with_operation_lines(plan_of):
    plan_lines = [
        line
        for line in plan_of("driver_summary").splitlines()
        if "operation_line" in line
    ]
    assert any(
        line.count("partial_count") > len(SEVERITY_WEIGHTS) for line in plan_lines
    )


def test_alarm_type_report_scans_two_columns_once(plan_of, written_plans):
    plans = plan_of("alarm_type_report") + "".join(written_plans.values())
    assert find_alarm_scan_schemas(plans) == ["driver:string,alarm_type:string"]


def test_logistic_fits_share_checkpoints(plan_of):
    *checkpoint_plans, _result_plan = plan_of("logistic_coefficients").split(
        "== Physical Plan =="
    )[1:]
    assert len(checkpoint_plans) == 2


def test_severity_is_summed_as_integers(plan_of):
    plan = plan_of("severity_score")
    assert "partial_sum(UnscaledValue(CASE" in plan and "as decimal" not in plan


@pytest.mark.parametrize("name", ["alarms_before_accident", "append_late_alarms"])
def test_result_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, odd_data, name, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            discover_jobs()[name](spark, odd_data), odd_data, get_sql_by_job()[name]
        )


def test_alarms_are_semi_joined_after_one_shuffle_when_accident_table_is_large(
    plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    plan = plan_of("alarms_before_accident")
    join_input_match = re.search(
        r"ShuffledHashJoin [^\n]*LeftSemi(.*?)/alarms\.parquet", plan, re.DOTALL
    )
    assert (
        join_input_match
        and join_input_match[1].count("Exchange") == 1
        and "Broadcast" not in plan
    )


def test_shuffle_prefilter_splits_skewed_partition(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    join_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(40_000, numPartitions=8).select(join_key.alias("key"), "id")
    keys_df = spark.range(0, 40_000, 8).toDF("key")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, skew_join_conf):
        filtered_df = joins.prefilter_by_keys(
            skewed_df, keys_df, ["key"], may_shuffle=True
        )
        partition_sizes = filtered_df.rdd.glom().map(len).collect()
    assert (
        sum(partition_sizes) == 35_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_global_row_number_spans_multiple_partitions(spark):
    with session_settings(spark, NO_BROADCAST_CONF):
        numbered_df = ranking.add_global_row_number(
            spark.range(5000).repartition(3), [F.desc("id")]
        )
        assert_same_rows(
            numbered_df, [(row_id, 5000 - row_id) for row_id in range(5000)]
        )
        assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_top_drivers_per_route_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of("top_drivers_per_route")
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") < 3000, 0).when(F.col("id") < 3900, F.col("id"))
    skewed_df = spark.range(4000).select(join_key.alias("key"), "id")
    lookup_df = spark.range(0, 5000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
