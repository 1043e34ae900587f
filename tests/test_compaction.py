"""Merging stored deliveries changes files, never the lines that readers see; the rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from claimforge.operators import cleaning
from claimforge.streaming import compaction
from claimforge.streaming.compaction import BucketedLines


def delivery(spark, day, *lines):
    rows = [(claim, number, "P1", "1", None, "10", "9", paid, f"{day}.csv", dt.datetime(2025, 1, day)) for claim, number, paid in lines]
    return spark.createDataFrame(rows, "claim_id string, service_line_number string, procedure_code string, units string, revenue_code string, "
                                       "line_charge string, line_allowed string, line_paid string, source_file string, received_at timestamp")


def test_a_compaction_can_stop_anywhere_and_deliveries_can_repeat(spark, tmp_path, monkeypatch):
    days = [delivery(spark, day, *[(f"C{i}", "1", str(day)) for i in range(40 - 9 * day)], ("C1", None, "1"), ("C1", None, "1"), (" ", "1", "1"))
            for day in (1, 2, 3)]
    table = BucketedLines(spark, str(tmp_path))
    assert table.compact() is None
    for n, raw in enumerate(days):
        table.add(raw, f"d{n}")
    table.add(days[0], "d0")
    everything = days[0].union(days[1]).union(days[2])
    wanted = Counter(tuple(r) for r in cleaning.current_claim_lines(cleaning.clean_claim_lines(everything)).drop("version_count").collect())

    def seen():
        return Counter(tuple(r) for r in table.current().select("claim_id", "service_line_number", "procedure_code", "units", "revenue_code",
                                                                "line_charge", "line_allowed", "line_paid", "source_file", "received_at").collect())

    assert seen() == wanted
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_):
            raise InterruptedError
        patched.setattr(table, "_commit", stop)
        table.compact()
    report = table.compact().collect()
    assert seen() == wanted and sum(r["rows_kept"] for r in report) == sum(wanted.values())
    assert sum(r["rows_delivered"] for r in report) == everything.filter("trim(claim_id) <> ''").count()
    assert all(r["files_after"] == 1 <= r["files_before"] for r in report) and max(r["files_before"] for r in report) > 1

    assert table.remove_replaced() == ["d0", "d1", "d2"] and os.listdir(tmp_path / "data") == ["delivery=merged-00000001"]
    table.add(days[1], "d1")
    again = table.compact().collect()
    assert seen() == wanted and sorted(r[:4] for r in again) == sorted(r[:4] for r in report)
    table.add(delivery(spark, 9, ("C1", "1", "99")), "d9")
    assert sum(r["rows_kept"] for r in table.compact().collect()) == sum(wanted.values())
    assert table.current().filter("claim_id = 'C1' and service_line_number = 1").first()["line_paid"] == 99


def test_no_task_writes_more_than_one_file(spark, tmp_path, monkeypatch):
    """What a task holds does not depend on how many files a compaction writes."""
    monkeypatch.setattr(compaction, "LINES_PER_FILE", 20)
    table = BucketedLines(spark, str(tmp_path))
    for day in range(1, 5):
        table.add(delivery(spark, day, *[(f"C{i}", str(day), "1") for i in range(300)]), f"d{day}")
    tasks = []
    with monkeypatch.context() as patched:
        def written(dealt, *_, **__):
            tasks.extend(dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("bucket").alias("buckets"),
                                                                               F.count(F.lit(1)).alias("lines")).collect())
            raise InterruptedError
        patched.setattr(compaction, "write_counted", written)
        with pytest.raises(InterruptedError):
            table.compact()
    assert len(tasks) == 16 * 4 and sum(t["lines"] for t in tasks) == 1200
    assert all(t["buckets"] == 1 for t in tasks)
