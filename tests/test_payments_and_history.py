"""Deciding, late and expected payments, member history and code repair on a few made-up rows each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from claimforge.operators import analytics, cleaning, dimensions, payments

DAY = dt.date(2025, 3, 1)


def at(day: int, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day)


def test_versions_open_on_change_only_and_also_for_earlier_values(spark):
    def told(received, start, state, zip3="100"):
        return "M1", "f", DAY, state, zip3, "Medicare", start, received

    rows = [told(at(1), DAY, "ny"), told(at(2), DAY, "NY"), told(at(3), DAY, "TX"), told(at(3), None, "CA"), told(at(4), DAY, "ny"),
            told(at(4), DAY, "ny"), told(at(5), DAY, None), told(at(6), DAY, None), (" ", "f", DAY, "NY", "1", "x", DAY, at(1))]
    df = spark.createDataFrame(rows, "member_id string, gender string, birth_date date, state string, zip3 string, payer_type string, "
                                     "eligibility_start_date date, received_at timestamp")
    found = dimensions.dim_members_history(df).orderBy("version").select("version", "state", "valid_from", "valid_to", "is_current").collect()
    assert [tuple(r) for r in found] == [(1, "NY", at(1), at(3), False), (2, "TX", at(3), at(4), False), (3, "NY", at(4), at(5), False),
                                         (4, None, at(5), None, True)]


def test_the_first_reason_that_applies_decides(spark):
    def header(claim, member="M1", npi="N1", payer="Medicare"):
        return claim, member, npi, DAY, payer

    headers = spark.createDataFrame([header("C1"), header("C2"), header("C3", member=" "), header("C4"), header("C5", npi=None), header("C6", npi=None)],
                                    "claim_id string, member_id string, rendering_npi string, service_from_date date, payer_type string")
    lines = spark.createDataFrame(
        [("C1", 1, "P1", Decimal(100), Decimal(70)), ("C2", 1, "P1", Decimal(100), None), ("C2", 2, "P2", Decimal(0), Decimal(0)),
         ("C3", 1, "??", Decimal(1), Decimal(1)), ("C4", 1, "??", None, Decimal(1)), ("C0", 1, "P1", Decimal(1), Decimal(1)),
         ("C5", 1, "P1", Decimal(10), Decimal(1)), ("C6", 1, "P1", Decimal(10), Decimal(1))],
        "claim_id string, service_line_number int, procedure_code string, line_charge decimal(18,2), line_paid decimal(18,2)")
    outside = spark.createDataFrame([("C4",)], "claim_id string")
    procedures = spark.createDataFrame([("P1",), ("P2",)], "procedure_code string")
    found = payments.adjudicate_claims(lines, headers, outside, procedures, analytics.rate_table(spark)).collect()
    assert {(r["claim_id"], r["service_line_number"]): (r["reason"], r["adjudicated_paid"], r["difference"]) for r in found} == {
        ("C1", 1): (None, Decimal("75.00"), Decimal("5.00")), ("C2", 1): ("DUPLICATE", Decimal("0.00"), None),
        ("C2", 2): ("NO_CHARGE", Decimal("0.00"), Decimal("0.00")), ("C3", 1): ("INCOMPLETE", Decimal("0.00"), Decimal("-1.00")),
        ("C4", 1): ("NOT_COVERED", Decimal("0.00"), Decimal("-1.00")), ("C0", 1): ("NO_HEADER", Decimal("0.00"), Decimal("-1.00")),
        ("C5", 1): (None, Decimal("7.50"), Decimal("6.50")), ("C6", 1): (None, Decimal("7.50"), Decimal("6.50"))}


def test_late_denials_keep_the_latest_notice_and_show_later_payment(spark):
    raw = spark.createDataFrame([("C1", "1", " late ", at(1)), ("C1", "1", "AUTH", at(2)), ("C1", "1", None, at(2)), ("C1", None, "LATE", at(2)),
                                 ("C2", "1", "LATE", at(1))],
                                "claim_id string, service_line_number string, denial_code string, received_at timestamp")
    headers = spark.createDataFrame([("C1", " commercial", dt.date(2024, 11, 30)), ("C2", "Commercial", dt.date(2024, 12, 1))],
                                    "claim_id string, payer_type string, service_from_date date")
    lines = spark.createDataFrame([("C1", 1, at(1)), ("C1", 2, at(1)), ("C2", 1, at(1))],
                                  "claim_id string, service_line_number int, first_received_at timestamp")
    lines = lines.withColumns({"line_charge": F.lit(5), "line_paid": F.lit(4)})
    found = payments.timely_filing_denials(lines, headers, cleaning.latest_denial_notices(raw)).collect()
    assert [(r["claim_id"], r["service_line_number"], r["lag_days"], r["denial_code"], r["overturned"]) for r in found] == [("C1", 1, 91, "AUTH", True)]


def test_a_month_without_earlier_payments_does_not_grow(spark):
    keys = spark.createDataFrame([("A", "p", dt.date(2025, 1, 5)), ("B", "p", dt.date(2025, 2, 5)), ("C", "p", dt.date(2025, 3, 5)),
                                  ("D", "q", dt.date(2025, 1, 5)), ("E", "q", dt.date(2025, 3, 5)), ("F", None, dt.date(2025, 3, 5))],
                                 "claim_id string, payer_key string, service_from_date date")
    lines = spark.createDataFrame(
        [("A", at(9, 1), 100), ("A", at(9, 2), 100), ("A", at(9, 3), 50), ("B", at(9, 2), 100), ("B", at(9, 3), 20), ("C", at(9), 60), ("C", at(9, 4), 7),
         ("D", at(9, 2), 10), ("E", at(9), 30), ("F", at(9), 1)], "claim_id string, first_received_at timestamp, paid int")
    lines = lines.withColumn("line_paid", F.col("paid").cast("decimal(18,2)"))
    found = {(r["payer_key"], r["year_month"]): (r["age"], float(r["paid_known"]), round(r["paid_expected"], 6), float(r["paid_later"]))
             for r in payments.late_claims_reserve(lines, keys, dt.date(2025, 3, 31)).collect()}
    # months one month old had grown from 200 to 320; two months old from 200 to 250
    assert found == {("p", "2025-01"): (2, 250, 250, 0), ("p", "2025-02"): (1, 120, 150, 0), ("p", "2025-03"): (0, 60, 120, 7),
                     ("q", "2025-01"): (2, 10, 10, 0), ("q", "2025-03"): (0, 30, 30, 0)}
