from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fleetrisk.operators.timelines import build_alarm_spans
from fleetrisk.plans import ingest_sql, streams, streams_sql
from fleetrisk.sources.batches import AppendTable
from fleetrisk.sources.tables import TableFolder
from fleetrisk.streaming import feeds
from fleetrisk.streaming.episodes import open_episode_table, find_candidate_episodes
from tests import made_up
from tests.made_up import append_feed_file, make_upload_rows, workbook
from tests.support import (
    assert_matches_sql,
    sorted_column_values,
    get_physical_plan,
    sorted_rows,
)

# Maps each job to a path pattern matching the last write of its second micro-batch.
ALARM_STREAMS = {
    "stream_distinct_alarms": r"distinct_alarms/.*-1$",
    "stream_driver_summary": r"live_driver_summary/.*-1$",
    "stream_hourly_counts": r"hourly_counts/.*-1$",
    "stream_risk_watchlist": r"risk_alert_counts/.*-1$",
    "stream_alarm_episodes": r"alarm_episodes/.*-1$",
}


def remove_last_checkpoint_commit(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(out_dir).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", ALARM_STREAMS)
def test_result_is_unchanged_by_batching_restarts_and_replays(
    spark, name, tmp_path, out_dir, stop_before_write
):
    job = getattr(streams, name)
    reference_sql = getattr(streams_sql, name.upper())
    data_dir = str(tmp_path / "data")
    tables = made_up.make_edge_case_tables()
    alarms = sorted(tables["alarms"], key=lambda row: row["row_no"])
    TableFolder(spark, data_dir).write(
        "accidents", made_up.create_raw_df(spark, "accidents", tables["accidents"])
    )
    for batch in (alarms[:40], alarms[40:500]):
        append_feed_file(data_dir, "alarms", batch[::-1])

    stop_before_write(ALARM_STREAMS[name])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, out_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, data_dir, out_dir, files_per_batch=1), data_dir, reference_sql
    )

    remove_last_checkpoint_commit(out_dir)
    append_feed_file(data_dir, "alarms", alarms[500:])
    assert_matches_sql(
        job(spark, data_dir, out_dir, files_per_batch=1), data_dir, reference_sql
    )
    if name == "stream_distinct_alarms":
        untimed_sql = (
            f"SELECT * FROM ({ingest_sql.CLEAN_ALARMS}) WHERE alarm_start_time IS NULL"
        )
        assert_matches_sql(
            AppendTable(spark, f"{out_dir}/untimed_alarms").read(),
            data_dir,
            untimed_sql,
        )


def test_new_alarms_are_written_without_caching(
    spark, odd_data, out_dir, written_plans
):
    streams.stream_distinct_alarms(spark, odd_data, out_dir)
    (plan,) = [
        plan for path, plan in written_plans.items() if "/distinct_alarms/" in path
    ]
    assert "InMemory" not in plan


@pytest.mark.parametrize("replayed", [False, True])
def test_deduplication_is_null_safe_and_keeps_untimed_duplicates(
    spark, tmp_path, out_dir, replayed
):
    # Synthetic alarms whose duplicates also share the same row_no.
    timed = {"row_no": 1, "driver": "7", "alarm_start_time": "2024-03-01 10:00:00"}
    untimed = {"row_no": 2, "driver": "7", "alarm_start_time": "NaT"}
    append_feed_file(
        tmp_path, "alarms", [timed, timed, untimed, untimed, timed | {"driver": None}]
    )
    streams.stream_distinct_alarms(spark, str(tmp_path), out_dir)
    if replayed:
        remove_last_checkpoint_commit(out_dir)
    for batch in (
        [],
        [untimed],
        [timed | {"driver": "7.0"}],
        [timed, timed | {"vehicle": ""}],
    ):
        append_feed_file(tmp_path, "alarms", batch)

    distinct_df = streams.stream_distinct_alarms(spark, str(tmp_path), out_dir, 1)
    start_time = datetime(2024, 3, 1, 10)
    assert sorted_rows(distinct_df) == [
        ("7", "", None, start_time),
        ("7", None, None, start_time),
    ]
    assert sorted_column_values(
        AppendTable(spark, f"{out_dir}/untimed_alarms").read(), "row_no"
    ) == [2, 2, 2]


def test_alert_is_written_in_triggering_batch(spark, tmp_path, out_dir):
    for first_row_no in (1, 4, 7):
        alarms = [
            {"row_no": first_row_no + offset, "driver": "7", "alarm_type": "speeding"}
            for offset in range(3)
        ]
        append_feed_file(tmp_path, "alarms", alarms)
    assert sorted_rows(
        streams.stream_risk_watchlist(spark, str(tmp_path), out_dir, 1)
    ) == [("7", "speeding", 4, None)]
    commits = AppendTable(spark, f"{out_dir}/risk_alerts").commits()
    assert [spark.read.parquet(commit.path).count() for commit in commits] == [0, 1, 0]


def test_out_of_order_alarms_are_handled_within_batch_but_raise_across_batches(
    spark, tmp_path
):
    for first_row_no in (5, 1):
        alarms = [
            {"row_no": first_row_no + offset, "driver": "7", "alarm_type": "speeding"}
            for offset in range(4)
        ]
        append_feed_file(tmp_path, "alarms", alarms)
    assert sorted_rows(streams.stream_risk_watchlist(spark, str(tmp_path))) == [
        ("7", "speeding", 4, None)
    ]
    with pytest.raises(StreamingQueryException, match="batch 1 is out of turn"):
        streams.stream_risk_watchlist(spark, str(tmp_path), files_per_batch=1)


def test_episode_lookup_pushes_down_batch_date_range(spark, tmp_path, out_dir):
    times = [
        "2024-03-01 23:58:00",
        "2024-03-20 10:00:00",
        "2024-03-02 00:01:00",
        "0001-01-01 00:00:00",
    ]
    for batch in (times[:2], times[2:]):
        append_feed_file(
            tmp_path,
            "alarms",
            [{"driver": "7", "alarm_start_time": time} for time in batch],
        )
    assert sorted_column_values(
        streams.stream_alarm_episodes(spark, str(tmp_path), out_dir, 1), "alarms"
    ) == [1, 1, 2]

    spans_df = build_alarm_spans(
        made_up.alarms(spark, "driver alarm_start_time", ("7", "2024-03-20 10:02:00")),
        300,
    )
    candidates_df = find_candidate_episodes(
        open_episode_table(spark, f"{out_dir}/alarm_episodes").read(), spans_df, 300
    )
    scans = [
        line
        for line in get_physical_plan(candidates_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all(
        "GreaterThanOrEqual(last_alarm,2024-03-20T00:00)" in scan for scan in scans
    )
    assert candidates_df.count() == 1


def test_late_alarm_merges_two_episodes_and_replaces_both(spark, tmp_path, out_dir):
    def ingest_and_get_episodes(*minutes):
        times = [f"2024-03-01 10:{minute:02d}:00" for minute in minutes]
        append_feed_file(
            tmp_path,
            "alarms",
            [
                {"driver": "7", "alarm_type": "yawn", "alarm_start_time": time}
                for time in times
            ],
        )
        episodes = sorted_rows(
            streams.stream_alarm_episodes(spark, str(tmp_path), out_dir)
        )
        return [
            (start.minute, end.minute, alarm_count)
            for _, start, end, alarm_count, _ in episodes
        ]

    assert ingest_and_get_episodes(10, 20, 40) == [
        (10, 10, 1),
        (20, 20, 1),
        (40, 40, 1),
    ]
    assert ingest_and_get_episodes(15, 50) == [(10, 20, 3), (40, 40, 1), (50, 50, 1)]
    assert ingest_and_get_episodes(5, 12, 40) == [(5, 20, 5), (40, 40, 2), (50, 50, 1)]


def test_distinct_workbooks_load_exactly_once_across_batches_and_restarts(
    spark, tmp_path, out_dir, stop_before_write
):
    header = ["Driver", "Speed(km/h)", "Alarm Start Time"]
    row = ["7.0", 47.5, "2024-04-01 10:00:00"]
    workbook_a = workbook([header, row, row, ["nan", 1]])
    workbook_b = workbook([header, row, [8, "--", "soon"]])
    append_feed_file(
        tmp_path,
        "alarm_workbooks",
        make_upload_rows(
            workbook_a, workbook_a, None, workbook([["Vehicle"], ["V-1"]])
        ),
    )
    append_feed_file(
        tmp_path,
        "alarm_workbooks",
        make_upload_rows(workbook_b, workbook_a, None, first_id=5),
    )
    stop_before_write(r"upload_log/.*-1$")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        streams.stream_workbook_ingest(spark, str(tmp_path), out_dir, files_per_batch=1)

    loaded_df = streams.stream_workbook_ingest(
        spark, str(tmp_path), out_dir, files_per_batch=1
    )
    alarm = ("7", None, 47.5, None, datetime(2024, 4, 1, 10), None)
    assert sorted_rows(loaded_df) == [
        alarm,
        alarm,
        alarm,
        ("8", None, None, None, None, None),
    ]
    upload_log_df = AppendTable(spark, f"{out_dir}/upload_log").read()
    statuses = [
        status for _, status in sorted_rows(upload_log_df.select("file_id", "status"))
    ]
    assert statuses == [
        "ok",
        "copy",
        "unreadable",
        "missing key",
        "ok",
        "copy",
        "unreadable",
    ]
    assert sorted_column_values(upload_log_df.filter("reason IS NULL"), "file_id") == [
        1,
        5,
    ]


def test_empty_source_directory_returns_empty_result(spark, tmp_path):
    (tmp_path / "alarms.parquet").mkdir()
    (tmp_path / "alarm_workbooks.parquet").mkdir()
    TableFolder(spark, str(tmp_path)).write(
        "accidents", made_up.create_raw_df(spark, "accidents", [])
    )
    for name in [*ALARM_STREAMS, "stream_workbook_ingest"]:
        assert getattr(streams, name)(spark, str(tmp_path)).count() == 0


def test_streaming_job_stops_queries_and_restores_session_config(spark, small_data):
    streams.stream_hourly_counts(spark, small_data)
    assert not spark.streams.active
    assert all(spark.conf.get(key, None) is None for key in feeds.STATE_STORE_SETTINGS)
