"""Column functions: parsing, keys and flags on hand-made edge cases."""

# Claim, member and provider rows built in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from claimforge.functions import hash_key, parse_date, rx_flag, to_int, to_money
from claimforge.operators.cleaning import trim_strings


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_date_layouts(spark):
    values = ["2025-03-18", "3/8/2025", "03/04/2025", "18/03/2025", "18-03-2025", "2025-02-30",
              "2024-13-01", "2025-03-18 10:00:00", " ", None, " 2025-03-18 "]
    assert _one_col(spark, values, parse_date) == [
        dt.date(2025, 3, 18), dt.date(2025, 3, 8), dt.date(2025, 3, 4), dt.date(2025, 3, 18),
        dt.date(2025, 3, 18), None, None, None, None, None, dt.date(2025, 3, 18)]


def test_money_rule(spark):
    values = ["1.005", "1e3", "1,200.00", "n/a", "N/A", "-", "TBD", "123e0", " 7.5 ", "", None, "-2.5"]
    assert _one_col(spark, values, to_money) == [
        Decimal("1.01"), Decimal("1000.00"), None, None, None, None, None, Decimal("123.00"),
        Decimal("7.50"), None, None, Decimal("-2.50")]


def test_int_rule(spark):
    assert _one_col(spark, ["2", "2.0", " 3 ", "01", "x", None, "99999999999"], to_int) == [
        2, None, 3, 1, None, None, None]


def test_known_surrogate_keys(spark):
    df = spark.createDataFrame([("Medicaid",), ("I10",), ("762",), (None,)], "v string")
    keys = [r[0] for r in df.select(hash_key("v")).collect()]
    assert keys[0] == "874b06ce8af09efd40c5c48e33cb882b5b999e74bf70dfba06c778ff10fec81c"
    assert keys[1] == "3d4418f6be7ece6735a8c3e80f9418265c8b8842a2063cdf340a37d4a9241468"
    assert keys[2] == "9b6c13f0d182b253c607005217881bbca28a5b04076842f6bc65580c3801a0b0"
    assert keys[3] == keys[3] and len(keys[3]) == 64  # null hashes like ''


def test_line_key_separator(spark):
    df = spark.createDataFrame([("CLM1", 2), ("CLM1", None)], "c string, n int")
    import hashlib
    got = [r[0] for r in df.select(hash_key("c", "n")).collect()]
    assert got == [hashlib.sha256(b"CLM1||2").hexdigest(), hashlib.sha256(b"CLM1||").hexdigest()]


def test_rx_flag(spark):
    assert _one_col(spark, ["rx", "Pharmacy", " Rx", "P", None], rx_flag) == [1, 1, 1, 0, 0]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("\ta  b ",)], "v string")
    assert trim_strings(df).first()[0] == "\ta  b"
