"""Operators on small tables built here, including odd rows (nulls, repeats, ties)."""

# Claim, member and provider rows built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from claimforge.operators import cleaning, dimensions, membership
from claimforge.operators.dedupe import first_by, latest_version

LINE_SCHEMA = ("claim_id string, service_line_number string, procedure_code string, units string, "
               "revenue_code string, line_charge string, line_allowed string, line_paid string, "
               "source_file string, received_at timestamp")


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 3, 0)


def test_latest_version_prefers_time_then_file_then_values(spark):
    df = spark.createDataFrame([
        ("k", _ts(1), "a", "x"), ("k", _ts(2), "a", "y"), ("k", _ts(2), "b", None), ("k", _ts(2), "b", "z"),
        (None, _ts(1), "a", "n"),
    ], "key string, received_at timestamp, source_file string, v string")
    out = {r["key"]: r for r in latest_version(df, ["key"], ["received_at", "source_file"], "n").collect()}
    assert out["k"]["v"] == "z" and out["k"]["n"] == 4
    assert out[None]["v"] == "n"


def test_first_by_descending_date_nulls_last(spark):
    df = spark.createDataFrame([
        ("m", None, "F"), ("m", dt.date(2024, 1, 1), "M"), ("m", dt.date(2024, 1, 1), "F"),
        ("m", dt.date(2023, 1, 1), "A")], "member_id string, start date, gender string")
    r = first_by(df, ["member_id"], [("start", False), ("gender", True)]).first()
    assert r["start"] == dt.date(2024, 1, 1) and r["gender"] == "F"


def test_clean_lines_rejects_and_counts(spark):
    rows = [
        (" CLM1 ", "1", " ab1 ", "2", None, "10.005", "6", "6", "f1", _ts(1)),
        ("CLM1", "1", "AB1", "2.0", None, "n/a", "6", "0.00", "f2", _ts(2)),
        ("", "1", "X", "1", None, "1", "1", "1", "f1", _ts(1)),
        (None, "1", "X", "1", None, "1", "1", "1", "f1", _ts(1)),
        ("   ", "1", "X", "1", None, "1", "1", "1", "f1", _ts(1)),
    ]
    raw = spark.createDataFrame(rows, LINE_SCHEMA)
    typed = cleaning.clean_claim_lines(raw)
    assert typed.count() == 5
    assert typed.filter("reject_reason = 'MISSING_REQUIRED_KEY'").count() == 3
    current = cleaning.current_claim_lines(typed).collect()
    assert len(current) == 1
    r = current[0]
    assert (r["claim_id"], r["procedure_code"], r["units"], r["line_charge"], r["line_paid"], r["version_count"]) == (
        "CLM1", "AB1", None, None, Decimal("0.00"), 2)


def test_current_headers_version_and_dates(spark):
    cols = list(cleaning.HEADER_COLUMNS)
    base = dict(zip(cols, ["CLM9", "MEM1", "P", "Medicaid", "18/03/2025", "2025-03-18", " 11", "B", "R", "S",
                           "T", "2025", "f1", _ts(1)]))
    later = dict(base, place_of_service_code="21", source_file="f2", received_at=_ts(5))
    blank = dict(base, claim_id=" ")
    df = spark.createDataFrame([Row(**base), Row(**later), Row(**blank)])
    out = cleaning.current_claim_headers(df).collect()
    assert len(out) == 1
    h = out[0]
    assert h["place_of_service_code"] == "21" and h["version_count"] == 2
    assert h["service_from_date"] == dt.date(2025, 3, 18) and h["year"] == 2025
    assert cleaning.rejected_claim_headers(df).count() == 1


def test_member_months_anniversaries_and_horizon(spark):
    enr = spark.createDataFrame([
        ("M1", "Medicaid", dt.date(2024, 1, 31), dt.date(2024, 4, 29), 2024),
        ("M2", "Medicaid", dt.date(2025, 11, 15), dt.date(2026, 2, 20), 2025),
        ("M3", "Medicaid", dt.date(2025, 5, 1), dt.date(2025, 4, 1), 2025),
        ("M4", "Medicaid", None, dt.date(2025, 4, 1), None),
    ], "member_id string, payer_type string, eligibility_start_date date, eligibility_end_date date, enroll_year int")
    out = membership.expand_member_months(enr, dt.date(2025, 12, 31))
    got = sorted((r["member_id"], r["Date_ID"]) for r in out.collect())
    assert got == [("M1", dt.date(2024, 1, 1)), ("M1", dt.date(2024, 2, 1)), ("M1", dt.date(2024, 3, 1)),
                   ("M2", dt.date(2025, 11, 1)), ("M2", dt.date(2025, 12, 1))]


def test_dim_date_iso_week_and_weekend(spark):
    headers = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),), (None,)],
                                    "service_from_date date")
    rows = {r["date_day"]: r for r in dimensions.dim_date(headers).collect()}
    assert len(rows) == 2
    sun, mon = rows[dt.date(2024, 12, 29)], rows[dt.date(2024, 12, 30)]
    assert (sun["day_of_week_num"], sun["day_of_week_name"], sun["is_weekend"]) == (1, "Sun", 1)
    assert (mon["week_of_year"], mon["year"], mon["date_key"]) == (1, 2024, 20241230)


def test_dim_date_fails_without_dates(spark):
    import pytest
    headers = spark.createDataFrame([(None,)], "service_from_date date")
    with pytest.raises(Exception, match="no service date"):
        dimensions.dim_date(headers).collect()


def test_continuous_spans_merge_adjacent(spark):
    enr = spark.createDataFrame([
        ("M", dt.date(2024, 1, 1), dt.date(2024, 1, 31)), ("M", dt.date(2024, 2, 1), dt.date(2024, 2, 10)),
        ("M", dt.date(2024, 1, 5), dt.date(2024, 1, 6)), ("M", dt.date(2024, 3, 1), dt.date(2024, 3, 2)),
        ("M", dt.date(2024, 4, 1), None)],
        "member_id string, eligibility_start_date date, eligibility_end_date date")
    out = sorted((r["period_start"], r["period_end"], r["spans"], r["days"])
                 for r in membership.continuous_enrollment_spans(enr).collect())
    assert out == [(dt.date(2024, 1, 1), dt.date(2024, 2, 10), 3, 41), (dt.date(2024, 3, 1), dt.date(2024, 3, 2), 1, 2)]


def test_claims_outside_eligibility_sweep_matches_brute_force(spark):
    enr = spark.createDataFrame([
        ("M1", dt.date(2024, 1, 1), dt.date(2024, 1, 31)), ("M1", dt.date(2024, 3, 1), None),
        ("M2", dt.date(2024, 5, 1), dt.date(2024, 4, 1))],
        "member_id string, eligibility_start_date date, eligibility_end_date date")
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2030, 1, 1)]
    claims = [(f"C{i}{m}", m, d) for i, d in enumerate(days) for m in ("M1", "M2", "M3")]
    headers = spark.createDataFrame(claims, "claim_id string, member_id string, service_from_date date")
    got = {(r["claim_id"], r["reason"]) for r in membership.claims_outside_eligibility(headers, enr).collect()}
    spans = [tuple(r) for r in enr.collect()]

    def covered(m, d):
        return any(s is not None and s <= d and (e is None or d <= e) and (e is None or s <= e)
                   for mm, s, e in spans if mm == m)
    want = {(c, "NO_ENROLLMENT" if not any(s[0] == m for s in spans) else "OUTSIDE_SPAN")
            for c, m, d in claims if not covered(m, d)}
    assert got == want


def test_care_episodes_gap_rule(spark):
    h = spark.createDataFrame([
        ("M", dt.date(2024, 1, 1), dt.date(2024, 1, 10)), ("M", dt.date(2024, 2, 9), None),
        ("M", dt.date(2024, 3, 15), dt.date(2024, 3, 1)), ("M", dt.date(2024, 3, 15), dt.date(2024, 3, 16))],
        "member_id string, service_from_date date, service_to_date date")
    out = sorted(tuple(r) for r in membership.member_care_episodes(h).collect())
    assert out == [("M", dt.date(2024, 1, 1), dt.date(2024, 2, 9), 2, 40),
                   ("M", dt.date(2024, 3, 15), dt.date(2024, 3, 16), 2, 2)]


def test_sample_cohort_nested_and_repeatable(spark):
    enr = spark.createDataFrame([(f"MEM{i:010d}",) for i in range(400)], "member_id string")
    small = {r[0] for r in membership.sample_member_cohort(enr, 0.2).collect()}
    large = {r[0] for r in membership.sample_member_cohort(enr.repartition(7), 0.5).collect()}
    assert small <= large and 40 < len(small) < 120


def test_member_months_relabel_overflow(spark):
    enr = spark.createDataFrame([("M2", "Medicaid", dt.date(2025, 11, 15), dt.date(2026, 2, 20), 2025)],
                                "member_id string, payer_type string, eligibility_start_date date, "
                                "eligibility_end_date date, enroll_year int")
    out = membership.expand_member_months(enr, dt.date(2025, 12, 31), overflow="relabel").collect()
    got = sorted((r["Date_ID"], r["year"], r["eligibility_end_date"]) for r in out)
    assert got == [(dt.date(2025, 1, 1), 2025, dt.date(2025, 12, 31)), (dt.date(2025, 2, 1), 2025, dt.date(2025, 12, 31)),
                   (dt.date(2025, 11, 1), 2025, dt.date(2026, 2, 20)), (dt.date(2025, 12, 1), 2025, dt.date(2026, 2, 20))]


def test_header_view_fan_out_multiplies_by_diagnoses(spark):
    from claimforge.operators import facts, reports
    fh = spark.createDataFrame([("C1", "K1", 20250318, "I", None, None, None, None)],
                               "claim_id string, claim_fact_header_key string, date_key int, claim_type string, "
                               "member_key string, provider_key string, place_of_service_key string, payer_key string")
    fl = spark.createDataFrame([("C1", Decimal("527.00"), Decimal("850.00"), 1, Decimal("527.00"))],
                               "claim_id string, line_allowed decimal(18,2), line_charge decimal(18,2), units int, "
                               "line_paid decimal(18,2)")
    br = spark.createDataFrame([("K1", 1), ("K1", 2), ("K1", 4)], "claim_fact_header_key string, diagnosis_seq int")
    empty = {
        "members": "member_key string, member_id string, gender string, age double",
        "providers": "provider_key string, rendering_npi string, billing_npi string, taxonomies string, "
                     "provider_specialty string",
        "place": "place_of_service_key string, place_of_service_code string, place_of_service_name string, "
                 "place_of_service_description string",
        "payers": "payer_key string, payer_type string",
    }
    dims = {k: spark.createDataFrame([], v) for k, v in empty.items()}
    args = (facts.describe_stored_claims(fh, dims["payers"], dims["members"], dims["providers"], dims["place"]), fl)
    plain = reports.claim_header_view(*args).first()
    fanned = reports.claim_header_view(*args, bridge=br, fan_out=True).first()
    assert plain["LINE_CHARGE"] == Decimal("850.00") and fanned["LINE_CHARGE"] == Decimal("2550.00")
    assert plain["CLAIM_DATE"] == dt.date(2025, 3, 18)


def test_utilizing_members_keeps_groups_without_members(spark):
    from claimforge.operators.membership import utilizing_members

    # made-up claims; the second group names no member
    headers = spark.createDataFrame(
        [("Medicare", 2024, "M1"), ("Medicare", 2024, "M1"), ("Medicare", 2024, " "), ("Medicaid", 2024, None), ("Medicaid", 2024, "")],
        "payer_type string, year int, member_id string")
    assert {tuple(r) for r in utilizing_members(headers).collect()} == {("Medicare", 2024, 1), ("Medicaid", 2024, 0)}
