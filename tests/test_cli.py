"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from eurotally.__main__ import jobs, main
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    assert len(jobs()) >= 70
    assert "balance_per_client" in listed and "stream_client_metrics" in listed


def test_runs_a_job(spark, scratch):
    out = os.path.join(scratch, "summary")
    main(["results_summary", data_dir("sf0.001"), out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].id == "AllClients"
