"""Gold marts, wide views and spending reports.

Claim-level money is rolled up from lines to claims before joining other
claim-level data, so a join never multiplies lines by another many-side and
distinct-claim counts become plain counts (no extra distinct-aggregate
shuffle).  Top-k reports sort by their measure with the group key as the
last tie-breaker, which Spark plans as a per-partition top-k followed by a
merge of k rows per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions import hash_key, year_month
from claimforge.operators.facts import by_claim

MONEY_SUM = "decimal(28,2)"


def _claim_money(fact_line: DataFrame) -> DataFrame:
    """Per claim: sums of charge, allowed, paid, unpaid and units, and line count."""
    return fact_line.groupBy("claim_id").agg(
        F.sum("line_charge").alias("billed_amount"),
        F.sum("line_allowed").alias("line_allowed"),
        F.sum("line_paid").alias("paid_amount"),
        F.sum(F.col("line_charge") - F.col("line_paid")).alias("unpaid_amount"),
        F.sum(F.col("units").cast("bigint")).alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def mart_payer_month(fact_line: DataFrame, fact_header: DataFrame) -> DataFrame:
    """Claims, billed, allowed, paid, unpaid and units per payer and service month.

    Lines join their header on claim_id (claims without lines and orphan lines
    drop out).  Lines are summed per claim first, so claims_cnt is a count of
    claim rows.
    """
    per_claim = _claim_money(fact_line)
    header = fact_header.select("claim_id", "payer_key", year_month("service_from_date").alias("year_month"))
    joined = per_claim.join(header, "claim_id", "inner")
    zero = F.lit(0).cast(MONEY_SUM)
    return joined.groupBy("payer_key", "year_month").agg(
        F.count(F.lit(1)).alias("claims_cnt"),
        F.coalesce(F.sum("billed_amount"), zero).cast(MONEY_SUM).alias("billed_amount"),
        F.coalesce(F.sum("line_allowed"), zero).cast(MONEY_SUM).alias("line_allowed"),
        F.coalesce(F.sum("paid_amount"), zero).cast(MONEY_SUM).alias("paid_amount"),
        F.coalesce(F.sum("unpaid_amount"), zero).cast(MONEY_SUM).alias("unpaid_amount"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def claim_header_view(
    claims: DataFrame,
    fact_line: DataFrame,
    bridge: DataFrame | None = None,
    fan_out: bool = False,
) -> DataFrame:
    """One row per claim with a line: member, payer, provider and place attributes and line sums.

    ``claims`` is the header fact with its dimensions' attributes (``facts.described_claims``).
    With ``fan_out`` (and the ``bridge``), each claim's sums are multiplied by
    its number of diagnosis rows (at least one), as a view that left-joins the
    bridge before summing would give; the multiplication replaces the join.
    """
    money = fact_line.groupBy("claim_id").agg(
        F.sum("line_allowed").cast(MONEY_SUM).alias("LINE_ALLOWED"),
        F.sum("line_charge").cast(MONEY_SUM).alias("LINE_CHARGE"),
        F.sum(F.col("units").cast("bigint")).alias("UNITS"),
        F.sum("line_paid").cast(MONEY_SUM).alias("LINE_PAID"),
    )
    if fan_out:
        if bridge is None:
            raise ValueError("fan_out needs the diagnosis bridge")
        per_claim = bridge.groupBy("claim_fact_header_key").agg(F.count(F.lit(1)).alias("__dx"))
        keys = claims.select("claim_id", "claim_fact_header_key").join(per_claim, "claim_fact_header_key", "left")
        factor = F.greatest(F.coalesce(F.col("__dx"), F.lit(1)), F.lit(1))
        money = money.join(keys.select("claim_id", "__dx"), "claim_id", "left").select(
            "claim_id", *[(F.col(c) * factor).cast(MONEY_SUM if c != "UNITS" else "bigint").alias(c)
                          for c in ("LINE_ALLOWED", "LINE_CHARGE", "UNITS", "LINE_PAID")])
    h = claims.join(money, "claim_id", "inner")
    return h.select(
        F.col("claim_id").alias("CLAIM_ID"),
        F.col("date_key").alias("DATE_KEY"),
        F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("CLAIM_DATE"),
        F.col("claim_type").alias("CLAIM_TYPE"),
        F.col("member_id").alias("MEMBER_ID"),
        F.col("gender").alias("MEMBER_GENDER"),
        F.col("age").cast("int").alias("MEMBER_AGE"),
        F.col("payer_type").alias("PAYER_TYPE"),
        F.col("rendering_npi").alias("RENDERING_NPI"),
        F.col("billing_npi").alias("BILLING_NPI"),
        F.col("taxonomies").alias("TAXONOMIES"),
        F.col("provider_specialty").alias("PROVIDER_SPECIALTY"),
        F.col("place_of_service_code").alias("PLACE_OF_SERVICE_CODE"),
        F.col("place_of_service_name").alias("PLACE_OF_SERVICE_NAME"),
        F.col("place_of_service_description").alias("PLACE_OF_SERVICE_DESCRIPTION"),
        "LINE_ALLOWED", "LINE_CHARGE", "UNITS", "LINE_PAID",
    )


def claim_line_view(
    claims: DataFrame,
    fact_line: DataFrame,
    dim_procedures: DataFrame,
    dim_revenue: DataFrame,
) -> DataFrame:
    """One row per line of a known claim with claim, member, provider and code attributes.

    ``claims`` is the header fact with its dimensions' attributes (``facts.described_claims``).
    Lines exchange their long hash keys for codes before they are shuffled to their claims.
    """
    procs = F.broadcast(dim_procedures.select("procedure_code_key", "procedure_code"))
    revs = F.broadcast(dim_revenue.select("revenue_code_key", "revenue_code"))
    lines = fact_line.select("claim_id", "service_line_number", "procedure_code_key", "revenue_code_key",
                             "line_allowed", "line_charge", "units", "line_paid")
    coded = (lines.join(procs, "procedure_code_key", "left").join(revs, "revenue_code_key", "left")
             .drop("procedure_code_key", "revenue_code_key"))
    v = claims.join(coded, "claim_id", "inner")
    return v.select(
        F.col("claim_id").alias("CLAIM_ID"),
        F.col("is_rx_claim").alias("IS_RX_CLAIM"),
        F.col("date_key").alias("CLAIM_DATE"),
        F.col("claim_type").alias("CLAIM_TYPE"),
        F.col("service_line_number").alias("SERVICE_LINE_NUMBER"),
        F.col("member_id").alias("MEMBER_ID"),
        F.col("gender").alias("MEMBER_GENDER"),
        F.col("age").cast("int").alias("MEMBER_AGE"),
        F.col("rendering_npi").alias("RENDERING_NPI"),
        F.col("billing_npi").alias("BILLING_NPI"),
        F.col("taxonomies").alias("TAXONOMIES"),
        F.col("provider_specialty").alias("PROVIDER_SPECIALTY"),
        F.col("procedure_code").alias("PROCEDURE_CODE"),
        F.col("revenue_code").alias("REVENUE_CODE"),
        F.col("place_of_service_code").alias("PLACE_OF_SERVICE_CODE"),
        F.col("place_of_service_name").alias("PLACE_OF_SERVICE_NAME"),
        F.col("place_of_service_description").alias("PLACE_OF_SERVICE_DESCRIPTION"),
        F.col("line_allowed").alias("LINE_ALLOWED"),
        F.col("line_charge").alias("LINE_CHARGE"),
        F.col("units").alias("UNITS"),
        F.col("line_paid").alias("LINE_PAID"),
    )


def executive_kpis(fact_header: DataFrame, fact_line: DataFrame) -> DataFrame:
    """One row of headline figures over claims that have lines.

    Claims are rolled up per member first, so the member count is a count of
    groups rather than a distinct aggregate.
    """
    money = fact_line.groupBy("claim_id").agg(
        F.sum("line_charge").alias("c"), F.sum("line_allowed").alias("a"), F.sum("line_paid").alias("p"))
    claims = fact_header.select("claim_id", "member_key").join(money, "claim_id", "inner")
    per_member = claims.groupBy("member_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("c").alias("c"), F.sum("a").alias("a"), F.sum("p").alias("p"))
    totals = per_member.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_claims"),
        F.coalesce(F.sum("c"), F.lit(0)).cast(MONEY_SUM).alias("total_charge"),
        F.coalesce(F.sum("a"), F.lit(0)).cast(MONEY_SUM).alias("total_allowed"),
        F.coalesce(F.sum("p"), F.lit(0)).cast(MONEY_SUM).alias("total_paid"),
        F.count("member_key").alias("members_with_claims"),
    )
    return totals.select(
        "total_claims", "total_charge", "total_allowed", "total_paid", "members_with_claims",
        F.when(F.col("members_with_claims") > 0,
               F.col("total_claims").cast("double") / F.col("members_with_claims")).alias("claims_per_member"),
    )


def claims_by_dimension(
    headers: DataFrame,
    lines: DataFrame,
    diagnoses: DataFrame,
    dim_payers: DataFrame,
    dim_providers: DataFrame,
    dim_place: DataFrame,
    dim_procedures: DataFrame,
    dim_diagnosis: DataFrame,
) -> DataFrame:
    """Claims and spend per code of five dimensions, stacked as (dimension, code); unknown codes count together as null.

    A claim counts once per distinct code.  Its lines and its known diagnoses are
    folded into one row, which then gives an entry for each code, so lines,
    headers and diagnoses are each read once.  Sums are grouped by the
    delivered code first and looked up after that, so a provider with many
    claims is combined before any join.
    """
    money = ["line_charge", "line_allowed", "line_paid"]
    procedures = F.broadcast(dim_procedures.select("procedure_code", F.lit(True).alias("known")))
    # unknown procedures are one code (which no real one equals), so a claim with several counts once
    procedure = F.when(F.col("known"), F.col("procedure_code")).otherwise(F.lit("\u0000"))
    by_claim = (lines.join(procedures, "procedure_code", "left").groupBy("claim_id")
                .agg(*[F.sum(c).alias(c) for c in money], F.collect_list(procedure).alias("codes"),
                     F.collect_list(F.struct(procedure.alias("code"), *money)).alias("lines")))
    codes = F.broadcast(dim_diagnosis.select("diagnosis_code"))
    known = diagnoses.join(codes, "diagnosis_code", "left_semi").groupBy("claim_id").agg(F.collect_set("diagnosis_code").alias("diagnoses"))
    claims = (headers.select("claim_id", "payer_type", "rendering_npi", "place_of_service_code")
              .join(by_claim, "claim_id").join(known, "claim_id", "left"))

    def entry(dimension: str, code: Column, claims: Column = F.lit(1), amounts: Column | None = None) -> Column:
        return F.struct(F.lit(dimension).alias("dimension"), code.alias("code"), claims.alias("claims"),
                        *[(F.col(c) if amounts is None else amounts[c]).cast(MONEY_SUM).alias(c) for c in money])

    entries = claims.select(F.inline(F.concat(
        F.array(entry("payer", F.col("payer_type")), entry("provider", F.col("rendering_npi")),
                entry("place_of_service", F.col("place_of_service_code"))),
        F.coalesce(F.transform("diagnoses", lambda code: entry("diagnosis", code)), F.array()),
        F.transform("lines", lambda line, at: entry(
            "procedure", line["code"], (F.array_position("codes", line["code"]) == at + 1).cast("int"), line)))))
    delivered = entries.groupBy("dimension", "code").agg(F.sum("claims").alias("claims"), *[F.sum(c).alias(c) for c in money])

    lookups = [("payer", dim_payers, "payer_type"), ("provider", dim_providers, "rendering_npi"),
               ("place_of_service", dim_place, "place_of_service_code"), ("procedure", dim_procedures, "procedure_code"),
               ("diagnosis", dim_diagnosis, "diagnosis_code")]
    valid = reduce(DataFrame.unionByName, [dim.select(F.lit(name).alias("dimension"), F.col(code).alias("code")).distinct()
                                           for name, dim, code in lookups])
    return (delivered.join(valid.withColumn("valid", F.lit(True)), ["dimension", "code"], "left")
            .groupBy("dimension", F.when(F.col("valid"), F.col("code")).alias("code"))
            .agg(F.sum("claims").alias("claims"), *[F.sum(c).cast(MONEY_SUM).alias(c) for c in money]))


def diagnosis_spend_rows(
    dim_diagnosis: DataFrame,
    bridge: DataFrame,
    fact_header: DataFrame,
    fact_line: DataFrame,
    primary_only: bool = False,
) -> DataFrame:
    """One row per (bridge row, line of that claim): the input of the diagnosis reports."""
    b, claim = bridge, _claim_key(bridge)
    if primary_only:
        b = b.filter(F.col("diagnosis_seq") == 1)
    codes = F.broadcast(dim_diagnosis.select("diagnosis_code_key", "diagnosis_code", "long_description"))
    lines = fact_line.select(claim, "service_line_number", "procedure_code_key", "line_charge", "line_paid")
    return (
        b.select("diagnosis_code_key", "diagnosis_seq", claim)
        .join(codes, "diagnosis_code_key", "inner")
        .join(by_claim(fact_header.select("claim_fact_header_key", "claim_id")), claim, "inner")
        .join(by_claim(lines), claim, "inner")
        .select("diagnosis_code", "long_description", "diagnosis_seq", "claim_fact_header_key", "claim_id",
                "service_line_number", "procedure_code_key", "line_charge", "line_paid")
    )


# ------------------------------------------------------------ top-k reports
#
# The reports rank groups of diagnosis_spend_rows, which holds one row per
# (bridge row, line) of a claim.  Rather than materialising that product,
# lines are summed per claim (or per claim and procedure) and bridge rows are
# counted per claim (or per claim and code); a group's row count and charge
# are then sums of count x count and count x charge.  The result equals the
# plain join exactly, with every intermediate row an aggregate.

TITLE_DIAGNOSES = "TOP Diagnoses Driving Healthcare Spending"
TITLE_PROCEDURES = "TOP Procedures Driving Healthcare Spending"
TITLE_AVG_DIAGNOSIS = "TOP Average Cost per Claim by Diagnosis"


def _claim_key(bridge: DataFrame) -> str:
    """What the bridge's claims are joined by: their ids if it has them, as lines and headers are kept together by these."""
    return "claim_id" if "claim_id" in bridge.columns else "claim_fact_header_key"


def _bridge_counts(bridge: DataFrame, primary_only: bool, by_code: bool) -> DataFrame:
    b = bridge.filter(F.col("diagnosis_seq") == 1) if primary_only else bridge
    keys = [_claim_key(bridge), "diagnosis_code_key"] if by_code else [_claim_key(bridge)]
    return b.groupBy(*keys).agg(F.count(F.lit(1)).alias("bridge_rows"))


def _line_sums(fact_line: DataFrame, claim: str, by_procedure: bool) -> DataFrame:
    keys = [claim, "procedure_code_key"] if by_procedure else [claim]
    return (fact_line.filter(F.col(claim).isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("line_charge").alias("charge")))


def _rank(groups: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    return groups.orderBy(F.desc(measure), F.asc(key)).limit(k)


def _average(df: DataFrame) -> DataFrame:
    return df.withColumn("Average_line_charge", F.col("line_charge").cast("double") / F.col("claims"))


def diagnosis_spend_groups(
    dim_diagnosis: DataFrame, bridge: DataFrame, fact_line: DataFrame, primary_only: bool = False
) -> DataFrame:
    """diagnosis_spend_rows grouped by diagnosis code: total_rows, claims, line_charge."""
    claim = _claim_key(bridge)
    per_claim_code = _bridge_counts(bridge, primary_only, by_code=True).join(
        by_claim(_line_sums(fact_line, claim, by_procedure=False)), claim, "inner")
    grouped = per_claim_code.groupBy("diagnosis_code_key").agg(
        F.sum(F.col("bridge_rows") * F.col("lines")).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("charge") * F.col("bridge_rows")).cast(MONEY_SUM).alias("line_charge"),
    )
    codes = F.broadcast(dim_diagnosis.select("diagnosis_code_key", "diagnosis_code", "long_description"))
    return grouped.join(codes, "diagnosis_code_key", "inner").select(
        "diagnosis_code", "long_description", "total_rows", "claims", "line_charge")


def top_providers_by_spend(
    bridge: DataFrame, headers: DataFrame, fact_line: DataFrame, dim_providers: DataFrame, k: int = 5
) -> DataFrame:
    """Providers ranked by line charge over the diagnosis-by-line rows.

    Claims are summed per delivered provider number before these are looked up,
    so a provider with very many claims meets no join.
    """
    claim = _claim_key(bridge)
    per_claim = _bridge_counts(bridge, False, by_code=False).join(
        by_claim(_line_sums(fact_line, claim, by_procedure=False)), claim, "inner")
    header = headers.select("claim_id", hash_key("claim_id").alias("claim_fact_header_key"), "rendering_npi").select(claim, "rendering_npi")
    grouped = per_claim.join(by_claim(header), claim, "inner").groupBy("rendering_npi").agg(
        F.sum(F.col("bridge_rows") * F.col("lines")).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("charge") * F.col("bridge_rows")).cast(MONEY_SUM).alias("line_charge"),
    )
    known = grouped.join(dim_providers.select("rendering_npi", "provider_key"), "rendering_npi")
    ranked = _average(_rank(known, "provider_key", "line_charge", k))
    return ranked.select(F.lit(TITLE_DIAGNOSES).alias("Title"), "provider_key", "total_rows", "claims",
                         "line_charge", "Average_line_charge")


def procedure_spend_groups(bridge: DataFrame, fact_line: DataFrame, dim_procedures: DataFrame) -> DataFrame:
    """diagnosis_spend_rows joined to procedures, grouped by procedure code."""
    claim = _claim_key(bridge)
    per = _line_sums(fact_line, claim, by_procedure=True).join(
        by_claim(_bridge_counts(bridge, False, by_code=False)), claim, "inner")
    grouped = per.groupBy("procedure_code_key").agg(
        F.sum(F.col("bridge_rows") * F.col("lines")).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("charge") * F.col("bridge_rows")).cast(MONEY_SUM).alias("line_charge"),
    )
    procs = F.broadcast(dim_procedures.select("procedure_code_key", "procedure_code", "short_description"))
    return grouped.join(procs, "procedure_code_key", "inner").select(
        "procedure_code", "short_description", "total_rows", "claims", "line_charge")


def top_procedures_by_spend(bridge: DataFrame, fact_line: DataFrame, dim_procedures: DataFrame,
                            k: int = 5) -> DataFrame:
    """Procedures ranked by line charge over the diagnosis-by-line rows."""
    ranked = _average(_rank(procedure_spend_groups(bridge, fact_line, dim_procedures),
                            "procedure_code", "line_charge", k))
    return ranked.select(F.lit(TITLE_PROCEDURES).alias("Title"), "procedure_code", "short_description",
                         "total_rows", "claims", "line_charge", "Average_line_charge")


def top_procedures_by_avg_cost(bridge: DataFrame, fact_line: DataFrame, dim_procedures: DataFrame,
                               k: int = 5) -> DataFrame:
    """Procedures ranked by line charge per claim over the diagnosis-by-line rows."""
    groups = _average(procedure_spend_groups(bridge, fact_line, dim_procedures))
    ranked = _rank(groups, "procedure_code", "Average_line_charge", k)
    return ranked.select(F.lit(TITLE_PROCEDURES).alias("Title"), "procedure_code", "short_description",
                         "total_rows", "claims", "line_charge", "Average_line_charge")


def top_diagnoses_by_avg_cost(dim_diagnosis: DataFrame, bridge: DataFrame, fact_line: DataFrame,
                              k: int = 5) -> DataFrame:
    """Diagnoses (all positions) ranked by line charge per claim."""
    groups = _average(diagnosis_spend_groups(dim_diagnosis, bridge, fact_line, primary_only=False))
    ranked = _rank(groups, "diagnosis_code", "Average_line_charge", k)
    return ranked.select(F.lit(TITLE_AVG_DIAGNOSIS).alias("Title"), "diagnosis_code", "long_description",
                         "total_rows", "claims", "line_charge", "Average_line_charge")


def top_primary_diagnoses_by_spend(dim_diagnosis: DataFrame, bridge: DataFrame, fact_line: DataFrame,
                                   k: int = 5) -> DataFrame:
    """Primary diagnoses ranked by line charge."""
    groups = diagnosis_spend_groups(dim_diagnosis, bridge, fact_line, primary_only=True)
    return _average(_rank(groups, "diagnosis_code", "line_charge", k))


def top_primary_diagnoses_by_volume(dim_diagnosis: DataFrame, bridge: DataFrame, fact_line: DataFrame,
                                    k: int = 25) -> DataFrame:
    """Primary diagnoses ranked by number of distinct claims."""
    groups = diagnosis_spend_groups(dim_diagnosis, bridge, fact_line, primary_only=True)
    return _rank(groups, "diagnosis_code", "claims", k)
