"""Small derived columns used across layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# claim_type values (upper-cased, trimmed) that mark a pharmacy claim.
PHARMACY_CLAIM_TYPES = ("RX", "PHARMACY")


def rx_flag(claim_type: Column | str) -> Column:
    """1 for a pharmacy claim type, else 0 (a null type too)."""
    c = F.col(claim_type) if isinstance(claim_type, str) else claim_type
    return F.when(F.upper(F.trim(c)).isin(*PHARMACY_CLAIM_TYPES), 1).otherwise(0)


def year_month(d: Column | str) -> Column:
    """'yyyy-MM' of a date; null stays null."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
