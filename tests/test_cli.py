from pathlib import Path

from fleetrisk import cli
from tests import made_up
from tests.support import sorted_rows


def test_parser_derives_options_from_job_parameters():
    argv = [
        "driver_report",
        "data",
        "--routes",
        "10",
        "36A",
        "--least-alarms",
        "none",
        "--places",
        "30",
    ]
    options = cli.build_parser().parse_args([*argv, "--most-alarms", "200"])
    assert (
        options.routes,
        options.least_alarms,
        options.most_alarms,
        options.places,
    ) == (["10", "36A"], None, 200, 30)
    assert (
        cli.build_parser().parse_args(["monthly_run", "data", "--resume"]).resume
        is True
    )


def test_main_prints_and_saves_job_result(spark, tmp_path, out_dir, capsys):
    data_dir = made_up.write_tables(
        tmp_path / "data", alarms=[{"driver": "7.0", "alarm_type": "yawn"}]
    )
    assert (
        cli.main(
            [
                "severity_score",
                data_dir,
                "--weights",
                '{"yawn": 4.25}',
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert "4.25" in capsys.readouterr().out
    assert sorted_rows(spark.read.parquet(out_dir)) == [("7", 4.25)]


def test_missing_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    for job in ("monthly_run", "fleet_kpis"):
        assert cli.main([job, str(tmp_path)]) == 1
        assert "missing input" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = cli.build_parser().format_help()
    assert [
        name
        for name in cli.discover_jobs()
        if f"`{name}`" not in readme or name not in help_text
    ] == []
