"""Lenient parsing of delivered text into typed values.

Deliveries carry every value as text.  These helpers turn text into dates,
integers and money without ever failing a row: anything unreadable becomes
null, so one bad value never stops a load of millions of lines.  Each rule is
a regular-expression guard followed by a ``try_`` cast, which keeps the whole
expression inside Spark's generated code (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in deliveries, tried in this order.  The first layout
# whose shape matches the whole trimmed text and which gives a real calendar
# date wins, so '03/04/2025' is 4 March and '18/03/2025' is 18 March.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
)

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Thousands separators and words are not numbers.
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_PATTERN = r"^[+-]?[0-9]+$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Remove spaces at both ends.  Tabs and inner spaces stay; '' stays ''."""
    return F.trim(_col(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is null, empty, or only spaces."""
    col = _col(c)
    return col.isNull() | (F.trim(col) == F.lit(""))


def parse_date(c: Column | str) -> Column:
    """Read text as a date under the first matching layout, else null."""
    t = F.trim(_col(c))
    return F.coalesce(
        *[F.when(t.rlike(shape), F.try_to_date(t, layout)) for shape, layout in DATE_LAYOUTS]
    )


def to_int(c: Column | str) -> Column:
    """Integer text (after trimming) as int; '2.0', overflow and words give null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def to_money(c: Column | str) -> Column:
    """Decimal text as decimal(18,2), rounded half up; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))
