"""The stored load: idempotent reruns, lineage checks, batch selection and export round trips."""

# Claim, member and provider rows built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimforge.operators import analytics
from claimforge.plans import jobs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_batch_selection_errors(spark):
    lines = spark.createDataFrame([("C", "f1", dt.datetime(2024, 1, 1)), ("C", "f2", dt.datetime(2024, 1, 1))],
                                  "claim_id string, source_file string, received_at timestamp")
    assert analytics.latest_batch_id(lines).first()["source_file"] == "f2"
    assert analytics.select_batch(lines, "f1").count() == 1
    with pytest.raises(ValueError):
        analytics.select_batch(lines, "missing")
    with pytest.raises(Exception, match="empty"):
        analytics.latest_batch_id(lines.limit(0)).collect()


def test_export_round_trip(spark, odd):
    out = tempfile.mkdtemp(prefix="export-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.export_gold_csv(spark, odd, out).collect()}
    assert len(counts) == 15
    back = spark.read.option("header", "true").csv(os.path.join(out, "dim_providers"))
    assert back.count() == counts["dim_providers"]
    want = jobs.gold_dim_providers(spark, odd).select(*[F.col(c).cast("string") for c in back.columns])
    assert _rows(back) == _rows(want)
