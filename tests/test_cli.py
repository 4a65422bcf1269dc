"""End-to-end CLI tests, from initialising a store to running analysis jobs."""

import json

import pytest

from jobtide import cli
from tests.support import make_feed_item, make_feed_page, sample_dir


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        status = cli.main([str(argument) for argument in arguments])
        return status, "".join(capsys.readouterr())

    return run_command


def test_list_shows_all_jobs(run):
    status, output = run("list")
    assert status == 0 and len(output.splitlines()) == len(cli.jobs())
    assert "weekly_volume" in output and "read_ads" not in output


def test_follow_ingests_landed_json_for_downstream_jobs(run, tmp_path):
    store = tmp_path / "store"
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "1.json").write_text(
        json.dumps(make_feed_page(1, [make_feed_item("e1", "ad-7")]), default=str)
    )
    assert run("init", store)[0] == 0
    assert run("show", store) == (0, "current_ads\nfeed_events\nfeed_progress\n")
    assert run("follow", "pages", landing, store, "--format", "json")[0] == 0
    assert "ad-7" in run("run", "replay_current_ads", store)[1]
    assert run("index", store) == (0, "Ads refreshed in the index of words: 1\n")
    assert "analyst" in run("show", store, "indexed_words")[1]
    assert run("compact", store, "current_ads")[0] == 0
    assert (
        "ad-7" in run("run", "stage_job_ads", store, "--store", tmp_path / "results")[1]
    )
    assert "Analyst" in run("show", tmp_path / "results", "stage_job_ads")[1]
    status, output = run("run", "verify_ingestion_store", store)
    assert status == 0 and "All checks passed." in output


def test_failed_checks_return_nonzero_exit_status(run):
    status, output = run("run", "verify_ingestion_store", sample_dir("sf0.001"))
    assert status == 1 and "feed_progress.blank_feed_name" in output


def test_missing_path_reports_clear_error(run, tmp_path):
    for command in (("run", "active_ads"), ("show",)):
        status, output = run(*command, tmp_path / "mistyped")
        assert status == 1 and output.startswith("FAILED") and "mistyped" in output


def test_rejects_strict_option_for_unsupported_job(run):
    status, output = run("run", "active_ads", sample_dir("sf0.001"), "--strict")
    assert status == 1 and "no strict mode" in output


def test_rejects_index_option_for_unsupported_job(run, tmp_path):
    status, output = run(
        "run", "active_ads", sample_dir("sf0.001"), "--index", tmp_path
    )
    assert status == 1 and "uses no stored index" in output
