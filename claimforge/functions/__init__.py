"""Column expressions shared by the cleaning, dimension and report operators."""

from claimforge.functions.parse import (
    DATE_LAYOUTS,
    clean_text,
    is_blank,
    parse_date,
    to_int,
    to_money,
)
from claimforge.functions.keys import hash_key, line_key
from claimforge.functions.flags import rx_flag, utc_date, year_month

__all__ = [
    "DATE_LAYOUTS",
    "clean_text",
    "hash_key",
    "is_blank",
    "line_key",
    "parse_date",
    "rx_flag",
    "to_int",
    "to_money",
    "utc_date",
    "year_month",
]
