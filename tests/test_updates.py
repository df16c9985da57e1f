import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetrisk.operators.summary import SUMMARY_COLUMNS, driver_summary
from fleetrisk.operators.updates import AccidentFlags, CaseRegister, merge_into_summary
from fleetrisk.plans import (
    alarm_types,
    ingest,
    ingest_sql,
    summaries_sql,
    updates,
    updates_sql,
)
from fleetrisk.plans.inputs import InputReader
from fleetrisk.sources.batches import KeyedTable
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.made_up import make_upload_rows, workbook
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    sorted_rows,
)


def test_append_late_alarms_is_idempotent_and_preserves_existing_rows(
    spark, odd_data, out_dir
):
    inserted_df = updates.append_late_alarms(spark, odd_data, out_dir)
    assert "500" not in sorted_column_values(inserted_df, "driver")
    assert updates.append_late_alarms(spark, odd_data, out_dir).count() == 0
    stored_df = TableFolder(spark, out_dir).read("clean_alarms")
    assert_matches_sql(
        stored_df.filter("row_no IS NOT NULL"), odd_data, ingest_sql.CLEAN_ALARMS
    )
    assert_same_rows(
        stored_df.filter("row_no IS NULL").select(*inserted_df.columns), inserted_df
    )


def test_partially_written_alarm_table_is_rebuilt(spark, odd_data, out_dir):
    Path(out_dir, "clean_alarms.parquet", "_temporary").mkdir(parents=True)
    assert_matches_sql(
        updates.append_late_alarms(spark, odd_data, out_dir),
        odd_data,
        updates_sql.APPEND_LATE_ALARMS,
    )


def test_interrupted_upsert_preserves_summary_and_resumes_without_initial_export(
    spark, odd_data, tmp_path, out_dir, stop_before_write
):
    stop_before_write("changes")
    with pytest.raises(InterruptedError):
        updates.upsert_driver_summary(spark, odd_data, out_dir)
    table = KeyedTable(spark, f"{out_dir}/running_driver_summary", ["driver"])
    assert_matches_sql(
        table.read().select(*SUMMARY_COLUMNS), odd_data, summaries_sql.DRIVER_SUMMARY
    )
    no_initial_export_dir = made_up.write_tables(
        tmp_path / "later", **{**made_up.make_edge_case_tables(), "alarms": []}
    )
    for _ in range(2):
        result_df = updates.upsert_driver_summary(spark, no_initial_export_dir, out_dir)
        assert_matches_sql(result_df, odd_data, updates_sql.UPSERT_DRIVER_SUMMARY)
    assert len(table.commits()) == 2


def test_incremental_summary_matches_full_recompute(spark, odd_data, out_dir):
    alarms = InputReader(spark, odd_data).alarms()
    accidents = InputReader(spark, odd_data).accidents()
    table = KeyedTable(spark, out_dir, ["driver"], snapshot_every=2)
    for index, export_df in enumerate(alarms.randomSplit([0.02, 0.9, 0.08], seed=1)):
        merge_into_summary(table, export_df, accidents, f"export-{index}")
    assert_same_rows(
        table.read().select(*SUMMARY_COLUMNS), driver_summary(alarms, accidents)
    )


def test_register_handles_out_of_order_overlapping_interrupted_and_replayed_batches(
    spark, odd_data, out_dir, stop_before_write
):
    accidents = InputReader(spark, odd_data).accidents()
    row_numbers = sorted_column_values(accidents, "row_no")
    random.Random(2).shuffle(row_numbers)
    splits = row_numbers[:30], row_numbers[20:60], row_numbers[55:]
    first_batch, second_batch, third_batch = (
        accidents.filter(F.col("row_no").isin(split)) for split in splits
    )
    CaseRegister.at(spark, out_dir).apply(first_batch)
    stop_before_write("accident_cases/")
    with pytest.raises(InterruptedError):
        CaseRegister.at(spark, out_dir).apply(second_batch)
    register = CaseRegister.at(spark, out_dir)
    for batch in (third_batch, second_batch, first_batch):
        register.apply(batch)
    assert_matches_sql(
        register.current(), odd_data, updates_sql.UPSERT_ACCIDENT_REGISTER
    )
    missing_case_no_df = accidents.filter("coalesce(case_no, '') IN ('', 'nan')")
    assert_same_rows(register.unnumbered.read().drop("row_key"), missing_case_no_df)


def test_late_alarms_are_preserved_after_report_run_and_success_marker_deletion(
    spark, tmp_path, out_dir
):
    def append_and_count_drivers(driver):
        initial_alarms, late_alarms = (
            [{"driver": driver_id, "alarm_type": "yawn"}] for driver_id in ("1", driver)
        )
        data_dir = made_up.write_tables(
            tmp_path / str(driver), alarms=initial_alarms, late_alarms=late_alarms
        )
        updates.append_late_alarms(spark, data_dir, out_dir)
        return alarm_types.alarm_type_report(spark, data_dir, out_dir).first().drivers

    assert append_and_count_drivers(2.0) == 2
    Path(out_dir, "clean_alarms.parquet", "_SUCCESS").unlink()
    assert append_and_count_drivers(3.0) == 3
    assert sorted_column_values(
        TableFolder(spark, out_dir).read("clean_alarms"), "driver"
    ) == ["1", "2", "3"]


def test_successive_uploads_are_upserted_without_data_loss(spark, tmp_path, out_dir):
    def ingest_and_upsert(file_id, *rows):
        files = make_upload_rows(
            workbook([["Employee No", "Case No", "Case Status"], *rows]),
            first_id=file_id,
        )
        data_dir = made_up.write_tables(tmp_path / "in", accident_workbooks=files)
        ingest.ingest_accident_workbooks(spark, data_dir, out_dir)
        cases_df = updates.upsert_accident_register(spark, out_dir, out_dir, batches=1)
        return sorted_rows(cases_df.select("case_no", "case_status", "versions"))

    ingest_and_upsert(1, [7, "C-0", "open"], [7, "C-1", "open"])
    actual = ingest_and_upsert(2, [7, "C-1", "closed"], [8, "C-2", "open"])
    assert actual == [("C-0", "open", 1), ("C-1", "closed", 2), ("C-2", "open", 1)]


def test_upserts_sample_accident_workbooks(spark, small_data, out_dir):
    ingested_df = ingest.ingest_accident_workbooks(spark, small_data, out_dir)
    cases_df = updates.upsert_accident_register(spark, out_dir, out_dir)
    assert (
        sorted_column_values(cases_df, "case_no")
        == sorted(set(sorted_column_values(ingested_df, "case_no")) - {None, "", "nan"})
        != []
    )


def test_batch_merges_with_current_rows_without_scanning_history(
    spark, odd_data, out_dir, written_plans
):
    updates.upsert_accident_register(spark, odd_data, out_dir)
    (plan,) = [
        plan
        for path, plan in written_plans.items()
        if "accident_cases/00000002" in path
    ]
    assert (
        "accident_case_versions/00000002" in plan
        and "accident_case_versions/00000001" not in plan
    )


def test_flag_refresh_is_idempotent_order_independent_and_resumes_without_alarms(
    spark, tmp_path, out_dir, stop_before_write
):
    header = ["Employee No", "Case No"]
    first_file = workbook([header, [2, "C-5"], [2, "C-5"], [9, "C-6"], [None, "C-7"]])
    second_file = workbook([header, ["1.0"]])
    base_tables = {
        "alarms": [{"driver": driver} for driver in "1233"],
        "accidents": [{"employee_no": "1"}] * 2,
    }
    all_uploads_dir = made_up.write_tables(
        tmp_path / "whole",
        **base_tables,
        accident_workbooks=make_upload_rows(first_file, second_file, first_file, None),
    )
    expected = [
        ("1", 1, 3, 1, 1, False),
        ("2", 1, 2, 2, 1, True),
        ("3", 2, 0, 0, 0, False),
    ]
    assert (
        sorted_rows(
            updates.refresh_accident_flags(spark, all_uploads_dir, f"{out_dir}/at_once")
        )
        == expected
    )
    skipped_df = TableFolder(spark, f"{out_dir}/at_once").read(
        "skipped_accident_workbooks"
    )
    assert sorted_rows(skipped_df.select("file_id", "status")) == [
        (3, "copy"),
        (4, "unreadable"),
    ]

    initial_upload_dir = made_up.write_tables(
        tmp_path / "early",
        **base_tables,
        accident_workbooks=make_upload_rows(second_file),
    )
    stop_before_write("flagged_driver_summary/.*changes")
    with pytest.raises(InterruptedError):
        updates.refresh_accident_flags(spark, initial_upload_dir, out_dir, batches=1)
    no_alarms_dir = made_up.write_tables(
        tmp_path / "later", accident_workbooks=make_upload_rows(first_file, second_file)
    )
    for num_batches in (1, 2):
        assert (
            sorted_rows(
                updates.refresh_accident_flags(
                    spark, no_alarms_dir, out_dir, num_batches
                )
            )
            == expected
        )
    accident_flags = AccidentFlags.at(spark, out_dir)
    assert sorted_column_values(accident_flags.register.read(), "driver") == [
        "1",
        "1",
        "1",
        "2",
        "2",
        "9",
        None,
    ]
    assert set(SUMMARY_COLUMNS) < set(accident_flags.summary.read().columns)


def test_month_over_month_compares_ranks_with_stored_previous_month(
    spark, tmp_path, out_dir
):
    april_workbook = workbook(
        [
            ["Driver", "Alarm Type"],
            [1, "yawn"],
            [1, "yawn"],
            [3, "swaying"],
            [5, None],
            [6, None],
        ]
    )
    march_alarms = [{"driver": driver, "alarm_type": "other"} for driver in "1233444"]
    data_dir = made_up.write_tables(
        tmp_path / "both",
        alarms=march_alarms,
        alarm_workbooks=make_upload_rows(april_workbook, april_workbook),
    )
    expected = [
        ("2024-03", "1", 1, 0, 1.0, 0.0, None),
        ("2024-03", "2", 1, 0, 1.0, 0.0, None),
        ("2024-03", "3", 2, 0, 2.0, 0.5, None),
        ("2024-03", "4", 3, 0, 3.0, 0.75, None),
        ("2024-04", "1", 2, 0, 3.0, 0.75, 0.75),
        ("2024-04", "3", 1, 0, 0.8, 0.5, 0.0),
        ("2024-04", "5", 1, 0, 0.0, 0.0, None),
        ("2024-04", "6", 1, 0, 0.0, 0.0, None),
    ]
    assert (
        sorted_rows(
            updates.month_over_month(spark, data_dir, out_dir, "2024-03", "2024-04")
        )
        == expected
    )

    corrected_dir = made_up.write_tables(
        tmp_path / "later",
        alarm_workbooks=make_upload_rows(workbook([["Driver"], [4]])),
    )
    updates.month_over_month(spark, corrected_dir, out_dir, workbook_month="2024-04")
    after_gap_df = updates.month_over_month(
        spark, corrected_dir, out_dir, workbook_month="2024-06"
    )
    expected_new_rows = [
        ("2024-04", "4", 1, 0, 0.0, 0.0, -0.75),
        ("2024-06", "4", 1, 0, 0.0, 0.0, None),
    ]
    assert sorted_rows(after_gap_df) == expected[:4] + expected_new_rows
