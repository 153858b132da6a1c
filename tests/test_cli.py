"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskloom.cli import get_jobs, main


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_jobs() if f"`{name}`" not in readme] == []


def test_run_passes_job_arguments_and_writes_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "shuffled_fold_assign",
            awkward_dir,
            "--set",
            "n_folds=5",
            "--result",
            f"{tmp_path}/folds",
        ]
    )
    assert {
        row.fold for row in spark.read.parquet(f"{tmp_path}/folds").collect()
    } == set(range(5))


def test_run_rejects_unknown_argument(capsys):
    with pytest.raises(SystemExit):
        main(["run", "client_ids", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
