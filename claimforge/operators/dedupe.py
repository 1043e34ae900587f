"""Keep one row per business key.

Both helpers are plain grouped aggregates over a struct of the ordering
columns.  Spark runs them in two phases (a partial aggregate in every map task,
then a final one after the shuffle), so a key that holds a large share of all
rows is reduced to one row per map task before it is shuffled: no key ever
has to fit in one task, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def _restore(grouped: DataFrame, columns: Sequence[str], keys: Sequence[str], extra: Sequence[str]) -> DataFrame:
    return grouped.select(
        *[F.col(c) if c in keys else F.col(_WINNER)[c].alias(c) for c in columns],
        *[F.col(c) for c in extra],
    )


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_col: str | None = None,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per key: the greatest in ``order``, then in the remaining columns.

    Columns compare in the order given, nulls lowest.  With ``count_col`` the
    number of input rows of each key is added; ``also`` adds aggregates over
    them, which may take the place of columns.  Null keys form their own group.
    """
    columns = [c for c in df.columns if c not in (also or {})]
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    extra = {count_col: F.count(F.lit(1))} if count_col else {}
    extra |= also or {}
    grouped = df.groupBy(*keys).agg(F.max(packed).alias(_WINNER), *[c.alias(name) for name, c in extra.items()])
    return _restore(grouped, columns, keys, list(extra))


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, bool]],
) -> DataFrame:
    """One row per key: the first under ``order`` of (column, ascending), nulls last.

    Descending order is supported for numeric, date and timestamp columns.  The
    columns not named in ``order`` break remaining ties, ascending.
    """
    types = dict(df.dtypes)
    named = [c for c, _ in order]
    rest = [c for c in df.columns if c not in keys and c not in named]
    parts: list[Column] = []
    for i, (c, ascending) in enumerate(order):
        col = F.col(c)
        if not ascending:
            t = types[c]
            if t == "date":
                col = -F.unix_date(col)
            elif t.startswith("timestamp"):
                col = -F.unix_micros(col)
            else:
                col = -col
        parts.append(F.col(c).isNull().alias(f"__n{i}"))
        parts.append(col.alias(f"__v{i}"))
    payload = F.struct(*[F.col(c) for c in [*named, *rest]])
    grouped = df.groupBy(*keys).agg(F.min(F.struct(*parts, payload.alias("row"))).alias("__best"))
    return grouped.select(
        *[F.col(c) if c in keys else F.col("__best")["row"][c].alias(c) for c in df.columns]
    )
