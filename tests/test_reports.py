import logging

import pytest

from fleetrisk.operators import filters, ranking
from fleetrisk.plans import (
    alarm_types,
    alarm_types_sql,
    analysis,
    fleet,
    ingest,
    scores,
    scores_sql,
    summaries_sql,
)
from fleetrisk.sources.literals import create_local_dataframe
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.support import assert_matches_sql, sorted_column_values, run_sql, sorted_rows


@pytest.fixture
def drivers(spark):
    rows = [
        ("a", 5, 1, 30.0, "10, 2"),
        ("b", 200, 0, None, "2, 40"),
        ("c", 201, 1, 30.0 + 1e-12, "2.0, 236"),
    ]
    schema = "driver string, total_alarms bigint, has_accident int, avg_speed double, routes string"
    return create_local_dataframe(spark, rows, schema)


def test_alarm_range_filter_is_inclusive_and_unbounded_by_default(drivers):
    assert sorted_column_values(
        filters.filter_alarm_range(drivers, 5, 200), "driver"
    ) == ["a", "b"]
    assert filters.filter_alarm_range(drivers).count() == 3


def test_accident_filter_modes(drivers):
    drivers_per_mode = [
        sorted_column_values(filters.filter_accident(drivers, mode), "driver")
        for mode in filters.AccidentMode
    ]
    assert drivers_per_mode == [["a", "b", "c"], ["a", "c"], ["b"]]
    with pytest.raises(ValueError, match="Some Drivers"):
        filters.filter_accident(drivers, "Some Drivers")


def test_route_filter_matches_whole_tokens(drivers):
    assert sorted_column_values(filters.filter_routes(drivers, ["2"]), "driver") == [
        "a",
        "b",
    ]
    assert sorted_column_values(
        filters.filter_routes(drivers, ["2"], trim=False), "driver"
    ) == ["b"]
    assert filters.filter_routes(drivers, []).count() == 3


def test_ranking_sorts_nulls_last_and_ignores_floating_point_error(drivers):
    fastest_df = ranking.top_drivers(drivers, ["avg_speed"], places=5)
    assert sorted_rows(fastest_df.select("place", "driver")) == [
        (1, "a"),
        (2, "c"),
        (3, "b"),
    ]


def test_driver_report_writes_statistics_for_filtered_drivers(spark, odd_data, out_dir):
    summary_pdf = run_sql(odd_data, summaries_sql.DRIVER_SUMMARY).df()
    expected_pdf = summary_pdf[
        (summary_pdf.total_alarms <= 30) & (summary_pdf.has_accident == 0)
    ]
    report_df = fleet.driver_report(
        spark, odd_data, out_dir, None, 30, "Without Accident", routes=(), places=3
    )
    store = TableFolder(spark, out_dir)
    assert sorted_column_values(report_df, "driver") == sorted(expected_pdf.driver)
    assert store.read("driver_report_kpis").first() == (
        len(expected_pdf),
        0,
        round(expected_pdf.total_alarms.mean(), 2),
    )
    assert sorted_column_values(store.read("driver_report_top_drivers"), "place") == [
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert sum(
        sorted_column_values(
            store.read("driver_report_total_alarms_histogram"), "drivers"
        )
    ) == len(expected_pdf)
    assert store.read("driver_report_total_alarms_density").count() == 200
    assert (
        store.read("driver_report_alarms_by_accident_box").first()["median"]
        == expected_pdf.total_alarms.median()
    )
    assert (
        store.read("driver_report_speed_vs_alarms").count()
        == expected_pdf.avg_speed.count()
        < len(expected_pdf)
    )


def test_reports_include_all_drivers_by_default(spark, odd_data):
    summary_pdf = run_sql(odd_data, summaries_sql.DRIVER_SUMMARY).df()
    assert sorted_column_values(
        fleet.driver_report(spark, odd_data), "driver"
    ) == sorted(summary_pdf.driver)
    assert sum(
        sorted_column_values(fleet.total_alarms_histogram(spark, odd_data), "drivers")
    ) == len(summary_pdf)
    density_grid = sorted_column_values(
        fleet.total_alarms_density(spark, odd_data), "x"
    )
    assert (density_grid[0], density_grid[-1]) == (
        summary_pdf.total_alarms.min(),
        summary_pdf.total_alarms.max(),
    )


def test_sampled_analysis_is_stored_separately_and_readable_by_reports(
    spark, small_data, out_dir
):
    totals = analysis.analysis_run(spark, small_data, out_dir, sample_rows=1000).first()
    sampled_pdf = run_sql(small_data, summaries_sql.SAMPLE_DRIVER_SUMMARY).df()
    assert totals.total_alarms == sampled_pdf.total_alarms.sum() and not TableFolder(
        spark, out_dir
    ).has("clean_alarms")
    assert sorted_column_values(
        fleet.driver_report(spark, f"{out_dir}/sample"), "driver"
    ) == sorted(sampled_pdf.driver)


def test_alarm_type_report_reads_stored_alarms_and_writes_all_four_tables(
    spark, odd_data, out_dir
):
    ingest.clean_alarms(spark, odd_data, out_dir)
    alarm_types.alarm_type_report(spark, out_dir, out_dir)
    for name in (
        "alarm_type_report",
        "type_count_histogram",
        "type_count_density",
        "type_count_violin",
    ):
        assert_matches_sql(
            TableFolder(spark, out_dir).read(name),
            odd_data,
            getattr(alarm_types_sql, name.upper()),
        )


def test_alarm_type_report_warns_on_missing_table_or_column(spark, out_dir, caplog):
    with caplog.at_level(logging.WARNING):
        assert alarm_types.alarm_type_report(spark, out_dir).count() == 0
        TableFolder(spark, out_dir).write(
            "clean_alarms", create_local_dataframe(spark, [("7",)], "driver string")
        )
        assert alarm_types.alarm_type_report(spark, out_dir).count() == 0
    assert "is missing" in caplog.text and "has no alarm_type column" in caplog.text


def test_risk_band_filter_applies_only_to_accident_leaderboard(
    spark, odd_data, out_dir
):
    high_band_df = scores.risk_report(spark, odd_data, out_dir, bands=("High",))
    assert set(
        sorted_column_values(high_band_df.filter("board = 'accident'"), "risk_category")
    ) == {"High"}
    no_bands_df = scores.risk_report(spark, odd_data, out_dir, bands=())
    assert set(sorted_column_values(no_bands_df, "board")) == {
        "fatigue",
        "speeding",
        "overall",
    }
    non_accident_sql = (
        f"SELECT * FROM ({scores_sql.SCORE_HISTOGRAMS}) WHERE board <> 'accident'"
    )
    assert_matches_sql(
        TableFolder(spark, out_dir).read("score_histograms"), odd_data, non_accident_sql
    )
    with pytest.raises(ValueError, match="High Risk"):
        scores.risk_report(spark, odd_data, out_dir, bands=("High Risk",))


def test_risk_report_treats_missing_score_table_as_empty_and_warns(
    spark, tmp_path, caplog
):
    inputs = TableFolder(spark, str(tmp_path))
    inputs.write(
        "accidents", made_up.create_raw_df(spark, "accidents", [{"employee_no": "7.0"}])
    )
    inputs.write(
        "prior_fatigue_scores",
        create_local_dataframe(
            spark, [("7", 0.5)], "driver string, fatigue_probability double"
        ),
    )
    with caplog.at_level(logging.WARNING):
        assert sorted_rows(scores.risk_report(spark, inputs.root)) == [
            ("fatigue", 1, "7", 0.5, None, 1)
        ]
    assert "prior_accident_scores.parquet is missing" in caplog.text
