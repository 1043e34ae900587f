"""What payers owe: deciding claim lines, denials for late filing, and claims still to come."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions import is_blank, utc_date, year_month
from claimforge.operators.analytics import with_allowed_amount
from claimforge.operators.reports import MONEY_SUM

#: Days after service within which a payer takes claims; other payers set no limit.
FILING_LIMITS = {"Commercial": 90, "Medicaid": 180, "Unspecified": 180, "Medicare": 365, "Medicare Supplement": 365}
#: The last day whose arrivals are known when late claims are estimated.
DEFAULT_CUTOFF = _dt.date(2025, 12, 31)


def adjudicate_claims(lines: DataFrame, headers: DataFrame, outside: DataFrame, dim_procedures: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """Pay or deny every current line, and compare the amount with what the payer paid.

    ``outside(claim_id)`` names the claims that no enrolment covers.  The first
    rule that applies gives the reason of a denial.  A line is a duplicate if
    another claim with a smaller id bills the same procedure for the same
    member, provider and day.
    """
    claims = headers.select("claim_id", "member_id", "rendering_npi", "service_from_date", "payer_type", F.lit(True).alias("has_header"))
    known = F.broadcast(dim_procedures.select("procedure_code", F.lit(True).alias("known_procedure")))
    joined = (lines.select("claim_id", "service_line_number", "procedure_code", "line_charge", "line_paid")
              .join(claims, "claim_id", "left")
              .join(outside.select("claim_id", F.lit(True).alias("outside")), "claim_id", "left")
              .join(known, "procedure_code", "left"))
    service = ["member_id", "rendering_npi", "service_from_date", "procedure_code"]
    complete = F.col("service_from_date").isNotNull()
    for c in ("member_id", "rendering_npi", "procedure_code"):
        complete = complete & ~is_blank(c)
    # rows without a full key form groups of their own, so they don't meet in one partition
    alone = F.when(~complete, F.concat_ws(" ", "claim_id", "service_line_number"))
    joined = joined.withColumn("first_claim", F.min("claim_id").over(Window.partitionBy(*service, alone)))
    joined = with_allowed_amount(joined, rates)
    reasons = {
        "NO_HEADER": F.col("has_header").isNull(),
        "INCOMPLETE": is_blank("member_id") | F.col("service_from_date").isNull(),
        "NOT_COVERED": F.col("outside").isNotNull(),
        "UNKNOWN_PROCEDURE": F.col("known_procedure").isNull(),
        "NO_CHARGE": F.col("line_charge").isNull() | (F.col("line_charge") <= 0),
        "DUPLICATE": F.col("claim_id") > F.col("first_claim"),
    }
    reason = F.coalesce(*[F.when(applies, F.lit(name)) for name, applies in reasons.items()])
    paid = F.when(F.col("reason").isNull(), F.col("allowed")).otherwise(F.lit(0)).cast("decimal(18,2)")
    return joined.withColumn("reason", reason).select(
        "claim_id", "service_line_number", F.when(F.col("reason").isNull(), "PAY").otherwise("DENY").alias("decision"), "reason",
        paid.alias("adjudicated_paid"), F.col("line_paid").alias("payer_paid"),
        (paid - F.col("line_paid")).cast("decimal(19,2)").alias("difference"))


def timely_filing_denials(lines: DataFrame, headers: DataFrame, denials: DataFrame,
                          limits: Mapping[str, int] = FILING_LIMITS) -> DataFrame:
    """Denied lines that first arrived later after service than their payer's limit allows.

    ``lines`` carry ``first_received_at``; ``denials`` hold one notice per line.
    """
    days = F.create_map(*[F.lit(x) for payer, limit in limits.items() for x in (payer.upper(), limit)])
    claims = headers.select("claim_id", "payer_type", "service_from_date")
    late = (lines.select("claim_id", "service_line_number", "line_charge", "line_paid", utc_date("first_received_at").alias("arrived_on"))
            .join(denials, ["claim_id", "service_line_number"]).join(claims, "claim_id")
            .withColumn("lag_days", F.datediff("arrived_on", "service_from_date"))
            .withColumn("limit_days", F.try_element_at(days, F.upper(F.trim("payer_type"))))
            .filter("lag_days > limit_days"))
    return late.select("claim_id", "service_line_number", "payer_type", "service_from_date", "arrived_on", "lag_days", "limit_days",
                       "denial_code", "line_charge", F.coalesce(F.col("line_paid") > 0, F.lit(False)).alias("overturned"))


def late_claims_reserve(lines: DataFrame, header_keys: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per payer and service month, what is paid so far and what claims still to arrive will add.

    A development triangle: how much the paid amount of earlier months grew from
    one month of age to the next gives each payer's growth factors, and the
    factors that a month has yet to pass through are chained.  ``lines`` carry
    ``first_received_at``.  The lines are summed by payer, month and age first;
    everything after works on these few rows.
    """
    end = F.lit(cutoff)

    def month(date: F.Column) -> F.Column:
        return 12 * F.year(date) + F.month(date)

    served = header_keys.filter("payer_key is not null and service_from_date is not null").select(
        "claim_id", "payer_key", "service_from_date")
    arrived = utc_date("first_received_at")
    sums = (lines.select("claim_id", "line_paid", arrived.alias("arrived")).join(served, "claim_id")
            .groupBy("payer_key", year_month("service_from_date").alias("year_month"),
                     (month(end) - month(F.col("service_from_date"))).alias("month_age"),
                     F.when(F.col("arrived") <= end, F.greatest(month(F.col("arrived")) - month(F.col("service_from_date")), F.lit(0)))
                     .alias("age"))
            .agg(F.sum(F.coalesce("line_paid", F.lit(0))).cast(MONEY_SUM).alias("paid")).filter("month_age >= 0"))
    zero = F.lit(0).cast(MONEY_SUM)
    months = sums.groupBy("payer_key", "year_month", "month_age").agg(
        F.coalesce(F.sum(F.when(F.col("age").isNotNull(), F.col("paid"))), zero).cast(MONEY_SUM).alias("paid_known"),
        F.coalesce(F.sum(F.when(F.col("age").isNull(), F.col("paid"))), zero).cast(MONEY_SUM).alias("paid_later"))

    ages = months.select("payer_key", "year_month", F.explode(F.sequence(F.lit(0), F.col("month_age"))).alias("age"))
    by_age = Window.partitionBy("payer_key", "year_month").orderBy("age")
    triangle = (ages.join(sums.select("payer_key", "year_month", "age", "paid"), ["payer_key", "year_month", "age"], "left")
                .withColumn("upto", F.sum(F.coalesce("paid", zero)).over(by_age)).withColumn("next", F.lead("upto").over(by_age)))
    growth = (triangle.filter("next is not null").groupBy("payer_key", "age")
              .agg(F.sum("next").cast("double").alias("after"), F.sum("upto").cast("double").alias("before"))
              .select("payer_key", F.struct("age", F.when(F.col("before") == 0, 1.0).otherwise(F.try_divide("after", "before")).alias("factor"))
                      .alias("step"))
              .groupBy("payer_key").agg(F.sort_array(F.collect_list("step")).alias("steps")))
    to_come = F.filter("steps", lambda s: s["age"] >= F.col("month_age"))
    expected = F.reduce(F.coalesce(to_come, F.array()), F.col("paid_known").cast("double"), lambda paid, s: paid * s["factor"])
    return months.join(growth, "payer_key", "left").withColumn("paid_expected", expected).select(
        "payer_key", "year_month", F.col("month_age").alias("age"), "paid_known", "paid_expected",
        (F.col("paid_expected") - F.col("paid_known").cast("double")).alias("reserve"), "paid_later")
