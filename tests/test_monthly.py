import re
import shutil
from pathlib import Path

import numpy as np
import pytest

from fleetrisk.errors import InputError
from fleetrisk.ml import tasks
from fleetrisk.plans import (
    alarm_types_sql,
    analysis,
    features_sql,
    fleet_sql,
    ingest_sql,
    monthly,
    routes_sql,
    scores,
    summaries_sql,
)
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    sorted_column_values,
    pairwise_auc,
    get_physical_plan,
    run_job_with_sql_options,
    run_sql,
    sorted_rows,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def month(spark, medium_data, tmp_path_factory):
    """Run the full monthly pipeline and return its output table folder and sorted result rows."""
    store = TableFolder(spark, str(tmp_path_factory.mktemp("month")))
    return store, sorted_rows(monthly.monthly_run(spark, medium_data, store.root))


def get_stage_outcomes(store):
    return [row.outcome for row in store.read("run_log").orderBy("stage").collect()]


def test_monthly_run_lists_output_tables_and_logs_stages(month, medium_data):
    store, manifest = month
    driver_count, _, alarm_count, accident_count = run_sql(
        medium_data, summaries_sql.RUN_SUMMARY
    ).fetchall()[0]
    risk_tables = [
        (f"{risk}_risk", "models", driver_count)
        for risk in ("accident", "fatigue", "speeding", "combined")
    ]
    assert_same_rows(
        manifest,
        [
            ("clean_alarms", "analysis", alarm_count),
            ("clean_accidents", "analysis", accident_count),
            ("driver_summary", "analysis", driver_count),
            *risk_tables,
            ("model_comparison", "models", 12),
            (
                "alarm_type_report",
                "reports",
                len(run_sql(medium_data, alarm_types_sql.DISTINCT_ALARM_TYPES)),
            ),
            ("fleet_kpis", "reports", 3),
            ("top_drivers", "reports", 20),
        ],
    )
    assert (
        get_stage_outcomes(store) == ["succeeded"] * 3
        and min(sorted_column_values(store.read("run_log"), "seconds")) > 0
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("clean_alarms", ingest_sql.CLEAN_ALARMS),
        ("clean_accidents", ingest_sql.CLEAN_ACCIDENTS),
        ("driver_summary", summaries_sql.DRIVER_SUMMARY),
        ("accident_risk", summaries_sql.DRIVER_SUMMARY),
        ("combined_risk", features_sql.FATIGUE_FEATURES),
        ("combined_risk", features_sql.SPEEDING_FEATURES),
        ("alarm_type_report", alarm_types_sql.ALARM_TYPE_REPORT),
        ("fleet_kpis", fleet_sql.FLEET_KPIS),
        ("top_drivers", fleet_sql.TOP_DRIVERS),
        ("route_choices", routes_sql.ROUTE_CHOICES),
        ("feature_ranges", features_sql.FEATURE_RANGES),
    ],
    ids=lambda value: value if value.isidentifier() else "sql",
)
def test_output_tables_match_reference_sql_of_individual_jobs(
    month, medium_data, name, statement
):
    assert_matches_sql(
        month[0].read(name).select(run_sql(medium_data, statement).columns),
        medium_data,
        statement,
    )


@pytest.mark.parametrize("task", tasks.RISK_TASKS, ids=lambda task: task.label)
def test_best_model_auc_is_comparable_to_best_single_feature(month, task):
    store, _ = month
    scored_pdf = store.read(
        "accident_risk" if task is tasks.ACCIDENT else "combined_risk"
    ).toPandas()
    best_feature_auc = max(
        pairwise_auc(scored_pdf[feature].fillna(0), scored_pdf[task.label])
        for feature in task.features
    )
    assert scored_pdf[task.score].between(0, 1).all()
    assert (
        pairwise_auc(scored_pdf[task.score], scored_pdf[task.label])
        >= best_feature_auc - 0.05
    )
    metrics_pdf = (
        store.read_csv("model_comparison", monthly.COMPARISON_SCHEMA)
        .toPandas()
        .query("task == @task.name")
    )
    assert (
        len(metrics_pdf) == 4
        and (metrics_pdf.is_best == (metrics_pdf.auc == metrics_pdf.auc.max())).all()
    )
    assert (
        metrics_pdf.auc.max() >= best_feature_auc - 0.1
        and (metrics_pdf.auc == metrics_pdf.auc.round(3)).all()
    )


def test_combined_risk_and_leaderboards_use_stored_scores(month):
    store, _ = month
    combined_df = store.read("combined_risk")
    for name, task in zip(("accident", "fatigue", "speeding"), tasks.RISK_TASKS):
        stored_scores = sorted_rows(
            store.read(f"{name}_risk").select("driver", task.score)
        )
        assert sorted_rows(combined_df.select("driver", task.score)) == stored_scores
        leaderboard = sorted_rows(
            store.read("risk_report")
            .where(f"board = '{name}'")
            .select("place", "driver", "score")
        )
        assert [row[1:] for row in leaderboard] == sorted(
            stored_scores, key=lambda row: (-row[1], row[0])
        )[:20]
    combined_pdf = combined_df.toPandas()
    mean_score = combined_pdf[[task.score for task in tasks.RISK_TASKS]].mean(axis=1)
    assert combined_pdf.overall_risk_index.tolist() == pytest.approx(
        mean_score.tolist()
    )
    accident_risk_pdf = store.read("accident_risk").toPandas()
    band_conditions = [
        accident_risk_pdf.risk_score <= threshold for threshold in (0, 0.3, 0.7)
    ]
    assert (
        accident_risk_pdf.risk_category.tolist()
        == np.select(band_conditions, [None, "Low", "Medium"], "High").tolist()
    )


@pytest.mark.parametrize(
    "name", ["driver_report", "fleet_kpis", "top_drivers", "total_alarms_histogram"]
)
def test_driver_reports_read_only_stored_summary(
    spark, month, medium_data, name, written_plans
):
    report_df = run_job_with_sql_options(spark, name, month[0].root)
    assert_matches_sql(report_df, medium_data, getattr(fleet_sql, name.upper()))
    plans = get_physical_plan(report_df) + "".join(written_plans.values())
    assert "driver_summary.parquet" in plans and not re.search(
        r"/(clean_)?alarms\.parquet", plans
    )
    assert name != "driver_report" or "GreaterThanOrEqual(total_alarms,5)" in plans


def test_risk_report_uses_scores_from_completed_run(spark, month, out_dir):
    store, _ = month
    leaderboard_df = scores.risk_report(
        spark, store.root, out_dir, bands=("Medium",)
    ).where("board = 'accident'")
    medium_scores = sorted_column_values(
        store.read("accident_risk").where("risk_category = 'Medium'"), "risk_score"
    )
    assert sorted_column_values(leaderboard_df, "score") == medium_scores[-20:]
    assert (
        sum(sorted_column_values(scores.score_backtest(spark, store.root), "drivers"))
        == 3 * store.read("driver_summary").count()
    )
    overall_df = TableFolder(spark, out_dir).read("overall_leaderboard").drop("place")
    assert overall_df.columns == [
        "driver",
        *(task.score for task in tasks.RISK_TASKS),
        "overall_risk_index",
    ]
    combined_rows = sorted_rows(store.read("combined_risk").select(overall_df.columns))
    assert_same_rows(
        overall_df, sorted(combined_rows, key=lambda row: (-row[-1], row[0]))[:20]
    )


def test_report_from_run_returns_scores_and_ranks_without_modifying_inputs(
    spark, month, out_dir
):
    store, _ = month
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")
    }
    report_df = monthly.build_report_from_run(
        spark, store.root, out_dir, most_alarms=50, bands=("Low",)
    )
    columns = [
        "driver",
        *(task.score for task in tasks.RISK_TASKS),
        "overall_risk_index",
    ]
    assert sorted_rows(report_df.select(columns)) == sorted_rows(
        store.read("combined_risk").select(columns)
    )
    report_pdf = report_df.toPandas()
    leaderboards = {
        "alarms": (report_pdf[report_pdf.total_alarms <= 50], "total_alarms", 10),
        "accident": (report_pdf[report_pdf.risk_category == "Low"], "risk_score", 20),
        "fatigue": (report_pdf, "fatigue_probability", 20),
        "speeding": (report_pdf, "speeding_probability", 20),
        "overall": (report_pdf, "overall_risk_index", 20),
    }
    for name, (eligible_pdf, sort_col, top_n) in leaderboards.items():
        top_ranks = eligible_pdf.sort_values(
            [sort_col, "driver"], ascending=[False, True]
        )[f"{name}_place"][:top_n]
        assert (
            top_ranks.tolist() == list(range(1, top_n + 1))
            and report_pdf[f"{name}_place"].count() == top_n
        )
    assert (
        TableFolder(spark, out_dir)
        .read_csv("model_comparison", monthly.COMPARISON_SCHEMA)
        .count()
        == 12
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*")
    } == original_mtimes


def test_report_from_run_requires_only_driver_summary(spark, month, out_dir, caplog):
    with pytest.raises(InputError, match="driver_summary"):
        monthly.build_report_from_run(spark, out_dir)
    for name in ("driver_summary", "fatigue_risk"):
        shutil.copytree(month[0].path(name), f"{out_dir}/{name}.parquet")
    report_pdf = monthly.build_report_from_run(spark, out_dir, out_dir).toPandas()
    assert (
        report_pdf.risk_score.isna().all()
        and report_pdf.fatigue_place.count() == 20
        and report_pdf.alarms_place.count() == 10
    )
    assert (
        caplog.text.count("is missing") == 4
        and Path(out_dir, "report", "risk_report.parquet").exists()
    )


def test_run_interrupted_in_reports_stage_resumes_without_refitting(
    spark, month, medium_data, out_dir, monkeypatch
):
    shutil.copytree(
        month[0].root, out_dir, ignore=shutil.ignore_patterns("fleet_kpis.parquet")
    )
    Path(out_dir, "fleet_kpis.parquet", "_temporary").mkdir(parents=True)
    store = TableFolder(spark, out_dir)
    store.write("run_log", month[0].read("run_log").where("stage <> 'reports'"))
    monkeypatch.setattr(
        monthly,
        "combined_risk",
        lambda *_, **__: pytest.fail("the models were fitted again"),
    )
    assert (
        sorted_rows(monthly.monthly_run(spark, medium_data, out_dir, resume=True))
        == month[1]
    )
    assert get_stage_outcomes(store) == ["succeeded"] * 3


def test_failed_stage_aborts_run_and_leaves_no_stale_baseline(
    spark, month, tmp_path, out_dir
):
    shutil.copytree(
        month[0].root, out_dir, ignore=shutil.ignore_patterns("baseline_bands.parquet")
    )
    Path(out_dir, "baseline_bands.parquet", "_temporary").mkdir(parents=True)
    data_dir = made_up.write_tables(
        tmp_path / "data", alarms=[{"driver": "1"}, {"driver": "2"}]
    )
    with pytest.raises(
        monthly.StageFailed, match="the models stage failed: Accident Risk needs"
    ):
        monthly.monthly_run(spark, data_dir, out_dir)
    store = TableFolder(spark, out_dir)
    assert get_stage_outcomes(store) == ["succeeded", "failed", "not run"]
    assert sorted_column_values(store.read("driver_summary"), "driver") == ["1", "2"]
    assert (
        store.read("baseline_risk").count()
        == store.read("baseline_feature_importance").count()
        == 0
    )


def test_missing_input_raises_before_any_write(spark, tmp_path, out_dir):
    with pytest.raises(InputError, match="alarms.parquet, .*accidents.parquet"):
        monthly.monthly_run(spark, str(tmp_path), out_dir)
    assert not Path(out_dir).exists()


def test_analysis_totals_with_and_without_trained_model(
    spark, small_data, odd_data, out_dir
):
    untrained = analysis.analysis_run(spark, odd_data, out_dir).first()
    assert untrained == (
        *run_sql(odd_data, summaries_sql.RUN_SUMMARY).fetchall()[0],
        False,
        None,
        None,
        None,
    )
    assert not TableFolder(spark, out_dir).has("baseline_risk")
    trained = analysis.analysis_run(spark, small_data, out_dir).first()
    assert trained[:5] == (
        *run_sql(small_data, summaries_sql.RUN_SUMMARY).fetchall()[0],
        True,
    )
    assert (
        sum(trained[5:])
        == trained.total_drivers
        == TableFolder(spark, out_dir).read("baseline_risk").count()
    )
