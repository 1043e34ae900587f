"""Sketch-based jobs stay within their stated error against exact brute-force answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from claimforge.functions import is_blank, year_month
from claimforge.plans import jobs


def test_distinct_members_within_five_percent(spark, sf001):
    est = {(r["payer_type"], r["year_month"]): r["members_estimate"]
           for r in jobs.approx_distinct_members_by_payer_month(spark, sf001).collect()}
    headers = jobs.silver_claim_headers(spark, sf001)
    exact = {(r["payer_type"], r["year_month"]): r["n"] for r in headers.groupBy(
        "payer_type", year_month("service_from_date").alias("year_month")).agg(
        F.countDistinct(F.when(~is_blank("member_id"), F.col("member_id"))).alias("n")).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, (key, est[key], n)


def test_charge_quantiles_within_rank_error(spark, sf001):
    out = {r["procedure_code"]: r for r in jobs.approx_charge_quantiles_by_procedure(spark, sf001).collect()}
    lines = jobs.silver_claim_lines_current(spark, sf001).filter(
        F.col("line_charge").isNotNull() & F.col("procedure_code").isNotNull())
    charges = defaultdict(list)
    for r in lines.select("procedure_code", "line_charge").collect():
        charges[r[0]].append(r[1])
    assert set(out) == set(charges)
    for code, values in charges.items():
        values.sort()
        n = len(values)
        assert out[code]["lines"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[code][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (code, col, v)
