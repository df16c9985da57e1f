from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetrisk import scratch
from fleetrisk.errors import InputError
from fleetrisk.session import run_concurrently
from fleetrisk.sources import tables
from fleetrisk.sources.batches import AppendTable, KeyedTable, compute_content_id
from fleetrisk.sources.literals import create_local_dataframe
from tests.support import sorted_rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_key_value_df(spark, **values):
    return create_local_dataframe(spark, values.items(), "key string, value int")


def test_csv_round_trip_preserves_special_characters_nulls_and_booleans(spark, out_dir):
    rows = [(' a, "b"\n\\', 0.1 + 0.2, True), ("", None, False), (None, 1e-9, None)]
    stored_df = tables.sink_csv(
        create_local_dataframe(spark, rows, "task string, auc double, is_best boolean"),
        out_dir,
    )
    assert sorted_rows(stored_df) == sorted_rows(rows)
    assert (
        next(Path(out_dir).glob("*.csv")).read_text().startswith("task,auc,is_best\n")
    )


def test_external_csv_is_read_with_explicit_schema(spark, tmp_path):
    (tmp_path / "models.csv").write_text("Task,AUC,Is_Best\nAccident Risk,0.5,True\n")
    df = tables.scan_csv(
        spark, str(tmp_path / "models.csv"), "task string, auc double, is_best boolean"
    )
    assert sorted_rows(df) == [("Accident Risk", 0.5, True)]


def test_scan_optional_returns_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    assert (
        tables.scan_optional(spark, str(tmp_path / "absent"), "driver string").count()
        == 0
    )
    (tmp_path / "damaged.parquet").write_text("not a Parquet file")
    with pytest.raises(SPARK_EXCEPTIONS):
        tables.scan_optional(
            spark, str(tmp_path / "damaged.parquet"), "driver string"
        ).count()


def test_append_is_idempotent_per_batch_id(spark, out_dir):
    for batch_id, value in [(0, 1), (1, 2), (0, 3)]:
        AppendTable(spark, out_dir).append(
            create_key_value_df(spark, a=value), batch_id
        )
    assert sorted_rows(AppendTable(spark, out_dir).read()) == [("a", 1), ("a", 2)]


def test_raises_on_unwritten_table_and_unsafe_batch_id(spark, out_dir):
    with pytest.raises(InputError, match="nothing is stored"):
        KeyedTable(spark, out_dir, ["key"]).read()
    with pytest.raises(ValueError, match="batch id"):
        AppendTable(spark, out_dir).append(
            create_key_value_df(spark, a=1), "../elsewhere"
        )


def test_upserts_and_deletes_persist_across_snapshots(spark, out_dir):
    batches = [
        ({"a": 1, "b": 1}, ""),
        ({"b": 2, "c": 2}, "a"),
        ({"a": 3, "b": 3}, "b"),
        ({"d": 4}, "c"),
        ({}, "dx"),
    ]
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        table = KeyedTable(spark, out_dir, ["key"], snapshot_every=3)
        table.upsert(
            create_key_value_df(spark, **upserts),
            batch_id,
            create_key_value_df(spark, **dict.fromkeys(deleted_keys)),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert sorted_rows(table.read()) == sorted(expected.items())
    assert [commit.kind for commit in table.commits()] == [
        "snapshot",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]
    assert table.superseded_folders() == [commit.path for commit in table.commits()[:3]]


def test_snapshot_interval_increases_as_table_grows(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"], snapshot_every=2, grows_along="value")
    for batch_id, key in enumerate("abcdefg"):
        table.upsert(create_key_value_df(spark, **{key: batch_id}), batch_id)
    assert [
        commit.sequence for commit in table.commits() if commit.kind == "snapshot"
    ] == [1, 3, 6]
    assert sorted_rows(table.read()) == list(zip("abcdefg", range(7)))


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["key"])
    table.upsert(create_key_value_df(spark, a=1), "first")
    with pytest.raises(SPARK_EXCEPTIONS):
        table.upsert(
            table.read().withColumn("value", F.raise_error("stopped").cast("int")),
            "second",
        )
    assert sorted_rows(table.read()) == [("a", 1)] and not table.has("second")
    table.upsert(create_key_value_df(spark, a=2), "second")
    assert sorted_rows(table.read()) == [("a", 2)]


def test_content_id_depends_on_data_but_not_row_or_column_order(spark):
    df = create_local_dataframe(spark, [("x", None), ("y", "z")], "a string, b string")
    assert compute_content_id(df) == compute_content_id(
        df.orderBy(F.desc("a")).select("b", "a")
    )
    variants = [
        df.union(df),
        create_local_dataframe(spark, [(None, "x"), ("y", "z")], df.schema),
        df.limit(0),
    ]
    assert len({compute_content_id(variant_df) for variant_df in [df, *variants]}) == 4


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in scratch.new_scratch_path(spark)
        != scratch.new_scratch_path(spark)
    )
    assert scratch.get_scratch_dir(spark) == scratch.get_scratch_dir(spark)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
