"""Enrolment spans, member months and utilization.

Spans become member months with ``sequence`` + ``explode`` (bounded by the
span length, never by the data size), coverage periods and care episodes are
built with window functions over one member at a time, and cohort sampling
hashes the member id so it is repeatable on any partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions import is_blank, year_month

DEFAULT_HORIZON = _dt.date(2025, 12, 31)


def expand_member_months(enrollments: DataFrame, horizon: _dt.date = DEFAULT_HORIZON,
                         overflow: str = "cut") -> DataFrame:
    """One row per monthly anniversary of each span's start, up to its end and the horizon.

    The anniversary is the start plus n months, its day clipped to the month's
    last day; Date_ID is the first day of that month.  With ``overflow`` =
    'relabel', anniversaries after the horizon's year are kept but relabelled
    to the same month of the horizon's year, with the end date set to the
    horizon, for exports that must end in the horizon's year.
    """
    if overflow == "relabel":
        return _relabelled_member_months(enrollments, horizon)
    last = F.least(F.col("eligibility_end_date"), F.lit(horizon))
    spans = enrollments.filter(
        F.col("eligibility_start_date").isNotNull()
        & F.col("eligibility_end_date").isNotNull()
        & (F.col("eligibility_start_date") <= last)
    )
    months = spans.select(
        "member_id", "payer_type", "eligibility_start_date", "eligibility_end_date", "enroll_year",
        F.explode(F.sequence(F.col("eligibility_start_date"), last, F.expr("INTERVAL 1 MONTH"))).alias("d"),
    )
    return months.select(
        "member_id", "payer_type", "eligibility_start_date", "eligibility_end_date", "enroll_year",
        F.year("d").alias("year"),
        F.trunc("d", "month").alias("Date_ID"),
        F.lit(1).alias("member_count"),
    )


def _relabelled_member_months(enrollments: DataFrame, horizon: _dt.date) -> DataFrame:
    start, end = F.col("eligibility_start_date"), F.col("eligibility_end_date")
    spans = enrollments.filter(start.isNotNull() & end.isNotNull() & (start <= end))
    months = spans.select(
        "member_id", "payer_type", "eligibility_start_date", "eligibility_end_date", "enroll_year",
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("d"))
    late = F.year("d") > F.lit(horizon.year)
    return months.select(
        "member_id", "payer_type", "eligibility_start_date",
        F.when(late, F.lit(horizon)).otherwise(F.col("eligibility_end_date")).alias("eligibility_end_date"),
        "enroll_year",
        F.when(late, F.lit(horizon.year)).otherwise(F.year("d")).alias("year"),
        F.when(late, F.make_date(F.lit(horizon.year), F.month("d"), F.lit(1)))
        .otherwise(F.trunc("d", "month")).alias("Date_ID"),
        F.lit(1).alias("member_count"),
    )


def membership_through_year(fact_membership: DataFrame, last_year: int = 2025) -> DataFrame:
    """Member months of ``last_year`` or earlier, unchanged."""
    return fact_membership.filter(F.year("year_month_date") <= F.lit(last_year))


def eligibility_window(enrollments: DataFrame, days: int = 365) -> DataFrame:
    """Each enrolment's start, start plus ``days``, and the start's year."""
    start = F.col("eligibility_start_date")
    return enrollments.select(
        "member_id", "eligibility_start_date",
        F.date_add(start, days).alias("window_end_date"),
        F.year(start).alias("enroll_year"),
    )


def enrollment_counts(enrollments: DataFrame) -> DataFrame:
    """Enrolment rows with a member id per payer and enrolment year."""
    return enrollments.groupBy("payer_type", "enroll_year").agg(F.count("member_id").alias("enrollments"))


def member_months_by_payer_year(member_months: DataFrame) -> DataFrame:
    """Sum of member months per payer and enrolment year of the span."""
    return member_months.groupBy("payer_type", "enroll_year").agg(
        F.sum("member_count").cast("bigint").alias("membership"))


def utilizing_members(headers: DataFrame) -> DataFrame:
    """Distinct members with a claim per payer and claim year.

    Computed as a distinct of (payer, year, member) followed by a count, which
    Spark runs as two ordinary aggregates with map-side combining.  A group
    whose claims name no member is listed with 0.
    """
    member = F.when(~is_blank("member_id"), F.col("member_id")).alias("member_id")
    members = headers.select("payer_type", "year", member).distinct()
    return members.groupBy("payer_type", "year").agg(F.count("member_id").alias("utilization"))


def membership_vs_utilization(member_months: DataFrame, headers: DataFrame) -> DataFrame:
    """Member months against utilizing members, per payer and (enrolment) year."""
    mm = member_months_by_payer_year(member_months).withColumnRenamed("enroll_year", "year")
    return mm.join(utilizing_members(headers), ["payer_type", "year"], "inner").select(
        "payer_type", "year", "membership", "utilization")


def sample_member_cohort(enrollments: DataFrame, fraction: float = 0.35, salt: str = "cohort") -> DataFrame:
    """Members whose salted id hash falls below ``fraction``.

    bucket = first 8 hex digits of SHA-256(salt + '|' + member_id) over 2^32.
    The draw is repeatable, independent of row order, and nested: a larger
    fraction gives a superset.
    """
    members = enrollments.filter(~is_blank("member_id")).select("member_id").distinct()
    digest = F.sha2(F.concat(F.lit(salt + "|"), F.col("member_id")), 256)
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(2.0 ** 32)
    return members.select("member_id", bucket.alias("bucket")).filter(F.col("bucket") < F.lit(fraction))


def member_history(
    member_ids: DataFrame,
    enrollments: DataFrame,
    headers: DataFrame,
    diagnoses: DataFrame,
    current_lines: DataFrame,
) -> DataFrame:
    """Enrolments, claims, diagnoses and lines of a set of members, stacked.

    ``member_ids`` is a DataFrame with a member_id column of any size; it is
    semi-joined, never collected.
    """
    ids = member_ids.select("member_id").distinct()
    enr = enrollments.join(ids, "member_id", "left_semi").select(
        F.lit("enrollment").alias("record_type"), "member_id", F.lit(None).cast("string").alias("claim_id"),
        F.lit(None).cast("int").alias("seq"), F.lit(None).cast("string").alias("code"),
        F.col("eligibility_start_date").alias("event_date"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    claims = headers.join(ids, "member_id", "left_semi").select("claim_id", "member_id", "service_from_date")
    clm = claims.select(
        F.lit("claim").alias("record_type"), "member_id", "claim_id", F.lit(None).cast("int").alias("seq"),
        F.lit(None).cast("string").alias("code"), F.col("service_from_date").alias("event_date"),
        F.lit(None).cast("decimal(18,2)").alias("amount"))
    owners = claims.select("claim_id", "member_id")
    dx = diagnoses.join(owners, "claim_id", "inner").select(
        F.lit("diagnosis").alias("record_type"), "member_id", "claim_id", F.col("diagnosis_seq").alias("seq"),
        F.col("diagnosis_code").alias("code"), F.lit(None).cast("date").alias("event_date"),
        F.lit(None).cast("decimal(18,2)").alias("amount"))
    ln = current_lines.join(owners, "claim_id", "inner").select(
        F.lit("line").alias("record_type"), "member_id", "claim_id", F.col("service_line_number").alias("seq"),
        F.col("procedure_code").alias("code"), F.lit(None).cast("date").alias("event_date"),
        F.col("line_charge").alias("amount"))
    return enr.unionByName(clm).unionByName(dx).unionByName(ln)


def continuous_enrollment_spans(enrollments: DataFrame) -> DataFrame:
    """Merge each member's overlapping or adjacent spans into coverage periods.

    Spans starting on the same day are first folded into one row (latest
    end, number of spans), so a member's window holds at most one row per
    calendar day.  A row opens a new period when it starts more than one day
    after the greatest end among the member's earlier rows (a running max
    over a window ordered by start): the gaps-and-islands method.
    """
    spans = enrollments.filter(
        F.col("eligibility_start_date").isNotNull() & F.col("eligibility_end_date").isNotNull()
        & (F.col("eligibility_start_date") <= F.col("eligibility_end_date"))
    ).groupBy("member_id", F.col("eligibility_start_date").alias("s")).agg(
        F.max("eligibility_end_date").alias("e"), F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("member_id").orderBy("s")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marked = spans.withColumn("prev_end", F.max("e").over(before)).withColumn(
        "new_period", F.when(F.col("prev_end").isNull() | (F.col("s") > F.date_add("prev_end", 1)), 1).otherwise(0))
    numbered = marked.withColumn("period", F.sum("new_period").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    periods = numbered.groupBy("member_id", "period").agg(
        F.min("s").alias("period_start"), F.max("e").alias("period_end"), F.sum("n").cast("bigint").alias("spans"))
    return periods.select(
        "member_id", "period_start", "period_end", "spans",
        (F.datediff("period_end", "period_start") + 1).alias("days"))


def member_care_episodes(headers: DataFrame, gap_days: int = 30) -> DataFrame:
    """Group each member's claims into episodes separated by more than ``gap_days``.

    A claim's end is its service_to_date when valid, else its start.  Claims
    starting on the same day always share an episode: they are first merged
    into one row per (member, day), then gaps are found with a running max.
    """
    c = headers.filter(~is_blank("member_id") & F.col("service_from_date").isNotNull())
    end = F.when(F.col("service_to_date").isNotNull() & (F.col("service_to_date") >= F.col("service_from_date")),
                 F.col("service_to_date")).otherwise(F.col("service_from_date"))
    days = c.groupBy("member_id", F.col("service_from_date").alias("s")).agg(
        F.max(end).alias("e"), F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("member_id").orderBy("s")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    marked = days.withColumn("prev_end", F.max("e").over(before)).withColumn(
        "new_ep", F.when(F.col("prev_end").isNull() | (F.datediff("s", "prev_end") > gap_days), 1).otherwise(0))
    numbered = marked.withColumn("ep", F.sum("new_ep").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    eps = numbered.groupBy("member_id", "ep").agg(
        F.min("s").alias("episode_start"), F.max("e").alias("episode_end"), F.sum("n").cast("bigint").alias("claims"))
    return eps.select("member_id", "episode_start", "episode_end", "claims",
                      (F.datediff("episode_end", "episode_start") + 1).alias("days"))


def claims_outside_eligibility(headers: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Claims whose service date no enrolment span of their member covers.

    A sweep per member instead of a join of claims to spans: span starts add
    one to a running coverage count, the day after a span ends subtracts one,
    and a service day is covered when the count is positive.  Starts, ends
    and claims are first reduced to one row per (member, day), so a member's
    window holds at most three rows per calendar day however many claims it
    has; the claims then take their day's verdict through an equi-join on
    (member, day).  A span with no end covers every later date; a span ending
    before it starts covers nothing.
    """
    claims = headers.filter(~is_blank("member_id") & F.col("service_from_date").isNotNull()).select(
        "claim_id", "member_id", F.col("service_from_date").alias("d"))
    s, e = F.col("eligibility_start_date"), F.col("eligibility_end_date")
    valid = enrollments.filter(s.isNotNull() & (e.isNull() | (s <= e)))
    starts = valid.select("member_id", s.alias("d"), F.lit(0).alias("kind"), F.lit(1).alias("delta"))
    ends = valid.filter(e.isNotNull()).select(
        "member_id", F.date_add(e, 1).alias("d"), F.lit(0).alias("kind"), F.lit(-1).alias("delta"))
    boundaries = starts.unionByName(ends).groupBy("member_id", "d", "kind").agg(F.sum("delta").alias("delta"))
    service_days = claims.select("member_id", "d").distinct().select(
        "member_id", "d", F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("delta"))
    sweep = Window.partitionBy("member_id").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = boundaries.unionByName(service_days).withColumn("coverage", F.sum("delta").over(sweep))
    gaps = swept.filter((F.col("kind") == 1) & (F.col("coverage") <= 0)).select("member_id", "d")
    uncovered = claims.join(gaps, ["member_id", "d"], "inner")
    enrolled = enrollments.select("member_id").distinct().withColumn("enrolled", F.lit(True))
    return uncovered.join(enrolled, "member_id", "left").select(
        "claim_id", "member_id", F.col("d").alias("service_from_date"),
        F.when(F.col("enrolled").isNull(), "NO_ENROLLMENT").otherwise("OUTSIDE_SPAN").alias("reason"))


def bucket_place_codes(headers: DataFrame, keep: Iterable[str] = ("11", "21", "22", "23", "02", "24", "31")) -> DataFrame:
    """Claims per place-of-service bucket; codes outside ``keep`` (null too) are OTHER."""
    code = F.upper(F.trim(F.col("place_of_service_code")))
    bucket = F.when(code.isin(*list(keep)), code).otherwise(F.lit("OTHER"))
    return headers.groupBy(bucket.alias("place_bucket")).agg(F.count(F.lit(1)).alias("claims"))


def readmissions_by_payer_month(headers: DataFrame, window_days: int = 30) -> DataFrame:
    """Institutional admissions and 30-day readmissions per payer and admission month.

    An admission is a current institutional claim ('I') with a member and a
    service start.  Its discharge is service_to_date when valid, else the
    start.  It counts as readmitted when another institutional claim of the
    same member starts 1 to ``window_days`` days after that discharge.
    Each member's distinct admission start days are gathered into one sorted
    array (at most one entry per calendar day, whatever the claim volume) and
    every admission checks that array; no pairs of claims are formed.
    """
    start, end = F.col("service_from_date"), F.col("service_to_date")
    adm = headers.filter((F.upper(F.trim("claim_type")) == "I") & ~is_blank("member_id") & start.isNotNull()).select(
        "member_id", "payer_type", start.alias("s"),
        F.when(end.isNotNull() & (end >= start), end).otherwise(start).alias("e"))
    starts = adm.groupBy("member_id").agg(F.array_sort(F.collect_set("s")).alias("starts"))
    flagged = adm.join(starts, "member_id", "inner").withColumn(
        "readmitted", F.exists("starts", lambda d: (d > F.col("e")) & (d <= F.date_add(F.col("e"), window_days))))
    g = flagged.groupBy("payer_type", year_month("s").alias("year_month")).agg(
        F.count(F.lit(1)).alias("admissions"), F.count(F.when(F.col("readmitted"), 1)).alias("readmissions"))
    return g.withColumn("readmission_rate", (F.col("readmissions") / F.col("admissions")).cast("double"))
