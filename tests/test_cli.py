"""The command-line runner lists jobs and writes a job's result."""

import tempfile

from provmesh.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "gold_view" in out and "end_to_end" in out
    assert {"gold_view", "registry_scd2", "practice_networks"} <= set(jobs())


def test_runs_a_job(spark, sf_small):
    out = tempfile.mkdtemp(prefix="provmesh-cli-") + "/view"
    jobs()["gold_view"](spark, sf_small).write.parquet(out)
    assert spark.read.parquet(out).count() > 0
