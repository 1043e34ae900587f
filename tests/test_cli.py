"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from claimforge.__main__ import job_names, main
from claimforge.plans import jobs


def test_lists_jobs():
    names = job_names()
    assert "mart_payer_month" in names and "refresh_all_layers" in names
    assert all(not n.startswith("_") for n in names)


def test_writes_the_job_result(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "mart")
    assert main(["mart_payer_month", odd, out, "--partitions", "8"]) == 0
    written = spark.read.parquet(out)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, jobs.mart_payer_month(spark, odd).collect()))
