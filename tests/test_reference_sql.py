"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from claimforge.plans import jobs, reference_sql
from tests.oracle import assert_same_rows

NAMES = sorted(n.lower() for n in dir(reference_sql) if n.isupper() and not n.startswith("_"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(reference_sql, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, getattr(reference_sql, name.upper()))
