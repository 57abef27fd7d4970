"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import pytest

from tidemark.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "hourly_panel_build" in names and "universe_read" in names
    assert all(not n.startswith("_") for n in names)


def test_runner_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/universe"
    assert main(["universe_read", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_runner_rejects_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
