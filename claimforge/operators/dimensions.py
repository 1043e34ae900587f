"""Gold dimensions: one row per business key with a hash surrogate key.

Dimensions are rebuilt from silver on each run; the members also have a table
with their history.  Where a key repeats, a fixed ordering picks the surviving
row, so a rebuild always gives the same table.  The calendar is generated from the claim date bounds without
bringing them to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions import clean_text, hash_key, is_blank
from claimforge.operators.dedupe import first_by


def dim_payers(payers: DataFrame) -> DataFrame:
    """payer_id, payer_type (the trimmed name) and payer_key = hash of the name."""
    named = payers.select(F.col("payer_id").cast("bigint").alias("payer_id"),
                          clean_text("payer_name").alias("payer_type"))
    one = named.groupBy("payer_id").agg(F.min("payer_type").alias("payer_type"))
    return one.withColumn("payer_key", hash_key("payer_type"))


def dim_members(enrollments: DataFrame) -> DataFrame:
    """One row per member from the enrolment with the latest start date.

    Ties go to the row smallest in gender, birth date, age, state, zip3 and
    payer type, nulls last.  member_key = hash of member_id.
    """
    cols = ["member_id", "gender", "birth_date", "age", "state", "zip3", "payer_type"]
    spans = enrollments.filter(~is_blank("member_id")).select(*cols, "eligibility_start_date")
    order = [("eligibility_start_date", False)] + [(c, True) for c in cols[1:]]
    one = first_by(spans, ["member_id"], order)
    return one.select(*cols).withColumn("member_key", hash_key("member_id"))


def dim_members_history(enrollments: DataFrame) -> DataFrame:
    """One row for each period in which a member's attributes stayed as they were delivered.

    Each delivery counts once per member, with the row of the latest enrolment
    start (ties as in ``dim_members``).  A version opens when a delivery changes
    any attribute, case aside, also back to earlier values, and holds until the
    next one opens.  A member's window has one row per delivery at most.
    """
    upper = {c: F.upper(c) for c in ("gender", "state", "payer_type")}
    cols = ["gender", "birth_date", "state", "zip3", "payer_type"]
    told = (enrollments.filter(~is_blank("member_id")).withColumns(upper)
            .select("member_id", "received_at", "eligibility_start_date", *cols))
    told = first_by(told, ["member_id", "received_at"], [("eligibility_start_date", False), *((c, True) for c in cols)])
    ordered = Window.partitionBy("member_id").orderBy("received_at")
    attributes = F.struct(*cols)
    opened = told.withColumn("before", F.lag(attributes).over(ordered)).filter(~attributes.eqNullSafe(F.col("before")))
    next_from = F.lead("received_at").over(ordered)
    return opened.select("member_id", F.row_number().over(ordered).alias("version"), *cols,
                         F.col("received_at").alias("valid_from"), next_from.alias("valid_to"), next_from.isNull().alias("is_current"))


def dim_providers(providers: DataFrame) -> DataFrame:
    """One row per rendering NPI; repeats keep the smallest remaining values."""
    cols = ["rendering_npi", "billing_npi", "provider_name", "taxonomies", "provider_specialty"]
    trimmed = providers.select(*[clean_text(c).alias(c) for c in cols]).filter(~is_blank("rendering_npi"))
    order = [(c, True) for c in ["billing_npi", "provider_name", "provider_specialty", "taxonomies"]]
    one = first_by(trimmed, ["rendering_npi"], order)
    return one.select(*cols).withColumn("provider_key", hash_key("rendering_npi"))


def _code_dimension(df: DataFrame, code: str, name: str, descriptions: list[str], key: str,
                    upper: bool = True) -> DataFrame:
    c = clean_text(code)
    if upper:
        c = F.upper(c)
    projected = df.select(c.alias(name), *[F.col(d) for d in descriptions]).filter(F.col(name).isNotNull())
    one = first_by(projected, [name], [(d, True) for d in descriptions])
    return one.select(name, *descriptions).withColumn(key, hash_key(name))


def dim_diagnosis_codes(codes: DataFrame) -> DataFrame:
    """diagnosis_code (trimmed, upper case), its descriptions and diagnosis_code_key."""
    return _code_dimension(codes, "diagnosis_code", "diagnosis_code",
                           ["short_description", "long_description"], "diagnosis_code_key")


def dim_procedure_codes(codes: DataFrame) -> DataFrame:
    """procedure_code (from hcpc), long and short description, procedure_code_key."""
    return _code_dimension(codes, "hcpc", "procedure_code",
                           ["long_description", "short_description"], "procedure_code_key")


def dim_revenue_codes(codes: DataFrame) -> DataFrame:
    """revenue_code as delivered (never re-padded), description, revenue_code_key."""
    return _code_dimension(codes, "revenue_code", "revenue_code", ["description"],
                           "revenue_code_key", upper=False)


def _column_named(df: DataFrame, name: str) -> str:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name} not found among {df.columns}")


def dim_place_of_service(codes: DataFrame) -> DataFrame:
    """place_of_service_code, name, description and key; column names matched by case."""
    renamed = codes.select(
        F.col(_column_named(codes, "place_of_service_code")).alias("code"),
        F.col(_column_named(codes, "place_of_service_name")).alias("place_of_service_name"),
        F.col(_column_named(codes, "place_of_service_description")).alias("place_of_service_description"),
    )
    return _code_dimension(renamed, "code", "place_of_service_code",
                           ["place_of_service_name", "place_of_service_description"],
                           "place_of_service_key")


def service_date_bounds(headers: DataFrame, col: str = "service_from_date") -> DataFrame:
    """One row: earliest and latest non-null service date (``lo``, ``hi``)."""
    return headers.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def dim_date(headers: DataFrame, col: str = "service_from_date") -> DataFrame:
    """One row per day between the earliest and latest service date, inclusive.

    Fails when there is no service date.  The bounds stay on the cluster: the
    one-row aggregate is expanded with ``sequence`` and ``explode``.
    """
    bounds = service_date_bounds(headers, col)
    days = bounds.select(
        F.explode(
            F.when(F.col("lo").isNull(), F.raise_error(F.lit("dim_date: no service date to bound the calendar")))
            .otherwise(F.sequence("lo", "hi"))
        ).alias("date_day")
    )
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("actual_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week_num"),
        F.date_format(d, "E").alias("day_of_week_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    )
