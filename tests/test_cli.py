"""The command line lists jobs and writes a job's rows."""

import os

from civicflow.__main__ import job_names, main


def test_jobs_are_listed(capsys):
    main(["jobs"])
    printed = capsys.readouterr().out
    assert all(name in printed for name in job_names())
    assert "agency_performance" in job_names()


def test_run_writes_a_job_to_parquet(spark, scratch, data_root):
    out = os.path.join(scratch, "trends")
    main(["run", "channel_trends", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0
