"""CLI tests, run in-process with the test Spark session."""

import json
import re
from pathlib import Path

import pandas as pd
import pytest

from jobtriage.cli import main
from jobtriage.registry import JOBS
from jobtriage.sources.schemas import JOB
from jobtriage.streaming.revisions import LatestJobs
from tests.books import Book, write_rows


def run(*args) -> None:
    main([str(arg) for arg in args])


def read_csv_folder(folder) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(folder.glob("*.csv"))))


def test_list_describes_every_job(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_documentation_lists_every_job():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(JOBS)


def test_job_applies_options_and_saves_csv(spark, tmp_path):
    source = Book().job(1).write(tmp_path / "source")
    (tmp_path / "policy.json").write_text(
        json.dumps({"cold_days": 5, "quiet_days": [1, 4]})
    )
    options = ["--as-of", "2026-03-27", "--policy", tmp_path / "policy.json"]
    run(
        "job",
        "cold_jobs",
        "--source",
        source,
        *options,
        "--save",
        tmp_path / "cold.csv",
    )
    assert list(read_csv_folder(tmp_path / "cold.csv").reason) == ["Inactive 5d"]


def test_invalid_arguments_exit_with_error_message(spark, empty_tables, tmp_path):
    with pytest.raises(SystemExit, match="label_balance takes no --as-of"):
        run("job", "label_balance", "--source", empty_tables, "--as-of", "2026-01-01")
    with pytest.raises(SystemExit, match="needs --model-path"):
        run("job", "score_with_saved_model", "--source", empty_tables)
    with pytest.raises(SystemExit, match="folder of Parquet files"):
        run(
            "stream",
            "latest_jobs",
            "--table",
            f"{JOB.log}=table:jobs",
            "--output",
            tmp_path,
        )
    with pytest.raises(SystemExit, match="job_labels is missing"):
        run("job", "label_balance", "--source", tmp_path)


def test_runs_single_stage_for_cohort_and_exports_output(spark, tmp_path):
    source = Book().job(1).job(2, account_id="B").write(tmp_path / "source")
    (tmp_path / "cohort.csv").write_text("account_id\nB\n")
    path_options = [
        "--source",
        source,
        "--output",
        tmp_path,
        "--cohort",
        tmp_path / "cohort.csv",
    ]
    run("run", "--stage", "extract", *path_options)
    run("export", "v1_labels", "--output", tmp_path)
    assert list(read_csv_folder(tmp_path / "csv" / "v1_labels.csv").job_key) == ["B|2"]


def test_stream_processes_available_files(spark, tmp_path):
    write_rows(
        JOB.log, Book().job(1).rows[JOB.log], tmp_path / "landing" / "first.parquet"
    )
    location = f"{JOB.log}={tmp_path / 'landing'}"
    run("stream", "latest_jobs", "--table", location, "--output", tmp_path / "out")
    assert LatestJobs(spark, tmp_path / "out").result().count() == 1
