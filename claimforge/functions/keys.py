"""Surrogate keys.

Dimension and fact keys are the lower-case SHA-256 hex digest of the business
key, so the same claim or code gets the same key in every run and on every
cluster without a lookup table.  Several parts are joined with '||'; a null
part hashes like the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def hash_key(*cols: Column | str) -> Column:
    """SHA-256 hex of the parts as text, null as '', joined by '||'."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def line_key(claim_id: Column | str, line_number: Column | str) -> Column:
    """Key of a claim line: the claim id and the line number as text."""
    return hash_key(claim_id, line_number)
