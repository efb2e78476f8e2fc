"""The command-line runner."""

from __future__ import annotations

from tickstream.__main__ import jobs, main


def test_lists_every_batch_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "window_metrics" in listed and "health_status_full" in listed
    assert listed == sorted(jobs())


def test_runs_a_job_to_parquet(spark, sf001, workdir):
    out = f"{workdir}/metrics"
    assert main(["symbol_universe", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
