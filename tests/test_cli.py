"""Tests for the command-line interface."""

import json
import math
from datetime import date, datetime
from pathlib import Path

import pytest

from funnelrank import cli
from funnelrank.catalog import JOBS
from funnelrank.config import (
    EXPORT_MODEL,
    FULL_MODEL,
    TIER_1,
    TIER_2,
    TIER_4,
    DateRange,
    Route,
    SettingsError,
)
from tests.builders import session, write_tables
from tests.comparing import read_report


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the shared SparkSession and two web sessions on different days."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data = write_tables(
        tmp_path,
        web_sessions=[session("a", pageviews=3), session("b", day=date(2017, 4, 25))],
    )
    return lambda job, *args: cli.main([job, "--data", data, *args])


def test_flags_override_config_file_settings(run, tmp_path, out):
    config = tmp_path / "settings.json"
    config.write_text(
        json.dumps({"window": {"start": "2017-04-11", "end": "2017-04-12"}})
    )
    assert (
        run(
            "baseline_kpis",
            "--config",
            str(config),
            "--set",
            "window.end=2017-04-30",
            "--output",
            out.root,
        )
        == 0
    )
    assert read_report(out.path("baseline_kpis"))[0]["total_sessions"] == 1


def test_result_is_written_under_job_name_when_job_has_no_sink(spark, run, out, capsys):
    assert run("top_engaged_non_buyers", "--set", "limit=1", "--output", out.root) == 0
    assert [
        row.fullvisitorid
        for row in spark.read.parquet(out.path("top_engaged_non_buyers")).collect()
    ] == ["a"]
    assert "total_pageviews" in capsys.readouterr().out


def test_invalid_settings_print_error_and_return_exit_code_2(run, capsys):
    assert run("holdout_validation", "--set", "split.scoring.end=2017-04-25") == 2
    assert "overlap" in capsys.readouterr().err
    assert run("stream_hourly_funnel") == 2
    assert "needs --output" in capsys.readouterr().err


def test_values_are_coerced_to_setting_types():
    def parse_setting(job, **overrides):
        (value,) = cli.build_job_kwargs(JOBS[job], overrides).values()
        return value

    model = parse_setting(
        "lead_score_table",
        model={"weights": {"add_to_cart": "9.5"}, "caps": {"session_count": None}},
    )
    assert model.weights == {**FULL_MODEL.weights, "add_to_cart": 9.5}
    assert model.caps == FULL_MODEL.without_caps("session_count").caps
    assert parse_setting("holdout_validation", model="export") is EXPORT_MODEL
    day = date(2017, 4, 1)
    assert parse_setting(
        "session_facts", window={"start": str(day), "end": str(day)}
    ) == DateRange(day, day)
    assert parse_setting(
        "production_conversion_feed", run_at="2017-05-02T06:00"
    ) == datetime(2017, 5, 2, 6)
    assert parse_setting(
        "uplift_projection", scenario={"capture_permille": "5,20"}
    ).capture_permille == (5, 20)
    assert parse_setting("export_conversions", sender="math:sqrt") is math.sqrt
    routes = parse_setting(
        "route_audiences", routes={TIER_2: None, TIER_4: {"destination": "exclusion"}}
    )
    assert (
        TIER_1 in routes
        and TIER_2 not in routes
        and routes[TIER_4] == Route("exclusion")
    )


@pytest.mark.parametrize(
    "given",
    [
        {"colour": "red"},
        {"limit": 2.5},
        {"limit": None},
        {"model": "huge"},
        {"window": {"from": "2017-04-01"}},
    ],
)
def test_rejects_unknown_settings_and_invalid_values(given):
    with pytest.raises(SettingsError):
        cli.build_job_kwargs(JOBS["top_scored_leads"], given)


def get_help_text(capsys, *args):
    with pytest.raises(SystemExit):
        cli.main([*args, "--help"])
    return capsys.readouterr().out


def test_help_lists_all_jobs_and_job_settings(capsys):
    assert set(JOBS) <= set(get_help_text(capsys).split())
    settings = {
        "window.end=2017-04-30",
        "scenario.capture_permille=3,10,50",
        "model.caps.add_to_cart=10",
    }
    assert settings <= set(get_help_text(capsys, "uplift_projection").split())


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []
