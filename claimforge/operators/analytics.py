"""Operational and spending analytics over the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions import is_blank, parse_date, rx_flag, to_int, to_money, utc_date, year_month
from claimforge.operators.reports import MONEY_SUM

# Allowed-to-charge rate per payer type used to reprice lines, and the rate
# for any other payer.
PAYER_RATES = {
    "Medicaid": "0.60",
    "Medicare": "0.75",
    "Commercial": "0.85",
    "Medicare Supplement": "0.80",
    "Unspecified": "0.65",
}
DEFAULT_RATE = "0.70"
RATE_TYPE = "decimal(4,2)"


def parse_service_dates(raw_headers: DataFrame) -> DataFrame:
    """Each raw header's service date texts beside the dates they are read as."""
    return raw_headers.select(
        "claim_id",
        F.col("service_from_date").alias("service_from_raw"),
        parse_date("service_from_date").alias("service_from_date"),
        F.col("service_to_date").alias("service_to_raw"),
        parse_date("service_to_date").alias("service_to_date"),
    )


def safe_cast_measures(raw_lines: DataFrame) -> DataFrame:
    """Money and unit texts of every raw line as numbers, with a count of unreadable values."""
    typed = raw_lines.select(
        "claim_id", "service_line_number",
        *[to_money(c).alias(c) for c in ("line_charge", "line_allowed", "line_paid")],
        to_int("units").alias("units"),
        *[F.col(c).alias(f"__raw_{c}") for c in ("line_charge", "line_allowed", "line_paid", "units")],
    )
    bad = sum(
        (F.col(f"__raw_{c}").isNotNull() & F.col(c).isNull()).cast("int")
        for c in ("line_charge", "line_allowed", "line_paid", "units")
    )
    return typed.select("claim_id", "service_line_number", "line_charge", "line_allowed", "line_paid", "units",
                        bad.alias("bad_values"))


def extract_code_digits(raw_headers: DataFrame, col: str = "place_of_service_code") -> DataFrame:
    """Distinct trimmed raw codes with their first run of digits and row counts."""
    trimmed = raw_headers.select(F.trim(F.col(col)).alias("raw_value")).filter(F.col("raw_value").isNotNull())
    coded = trimmed.withColumn("code", F.regexp_extract("raw_value", "[0-9]+", 0)).filter(F.col("code") != "")
    return coded.groupBy("raw_value", "code").agg(F.count(F.lit(1)).alias("rows"))


def rate_table(spark, rates: dict[str, str] = PAYER_RATES) -> DataFrame:
    """The payer rates as a small DataFrame (payer_type, rate)."""
    rows = [(k, v) for k, v in rates.items()]
    return spark.createDataFrame(rows, "payer_type string, rate string").select(
        "payer_type", F.col("rate").cast(RATE_TYPE).alias("rate"))


def reprice_lines(current_lines: DataFrame, headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines repriced at their payer's rate: allowed = paid = round(charge x rate, 2)."""
    payer = headers.select("claim_id", "payer_type")
    priced = with_allowed_amount(current_lines.select("claim_id", "service_line_number", "line_charge")
                                 .join(payer, "claim_id", "left"), rates)
    return priced.select("claim_id", "service_line_number", "payer_type", "rate", "line_charge",
                         F.col("allowed").alias("line_allowed"), F.col("allowed").alias("line_paid"))


def with_allowed_amount(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """``lines(payer_type, line_charge)`` with their payer's rate and the amount it allows."""
    priced = lines.join(F.broadcast(rates), "payer_type", "left").withColumn(
        "rate", F.coalesce(F.col("rate"), F.lit(DEFAULT_RATE).cast(RATE_TYPE)))
    return priced.withColumn("allowed", F.round(F.col("line_charge") * F.col("rate"), 2).cast("decimal(18,2)"))


def union_batches(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack tables of different layouts by column name, tagging each row's source."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("batch", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = [c for c in out.columns if c != "batch"] + ["batch"]
    return out.select(*cols)


def latest_batch_id(raw: DataFrame) -> DataFrame:
    """The newest delivery file, its arrival time and its row count; fails on an empty table.

    Files are counted first (one row per file), so only that small summary is
    ranked.
    """
    per_file = raw.groupBy("source_file").agg(F.max("received_at").alias("received_at"),
                                              F.count(F.lit(1)).alias("rows_in_batch"))
    newest = per_file.agg(F.max(F.struct("received_at", "source_file", "rows_in_batch")).alias("w"))
    return newest.select(
        F.when(F.col("w").isNull(), F.raise_error(F.lit("latest_batch_id: the table is empty")))
        .otherwise(F.col("w.source_file")).alias("source_file"),
        F.col("w.received_at").alias("received_at"),
        F.col("w.rows_in_batch").alias("rows_in_batch"),
    )


def select_batch(raw: DataFrame, batch: str = "latest") -> DataFrame:
    """Rows of one delivery file, named or the latest; an empty batch is an error."""
    if batch == "latest":
        name = latest_batch_id(raw).select("source_file")
        chosen = raw.join(F.broadcast(name), "source_file", "left_semi")
    else:
        chosen = raw.filter(F.col("source_file") == F.lit(batch))
    if chosen.isEmpty():
        raise ValueError(f"select_batch: batch {batch!r} has no rows")
    return chosen.select(*raw.columns)


def delivery_lag_profile(raw_headers: DataFrame) -> DataFrame:
    """Rows and days between service and receipt per delivery day and claim kind."""
    served = raw_headers.filter(~is_blank("claim_id")).withColumn("svc", parse_date("service_from_date")).filter(
        F.col("svc").isNotNull())
    kind_src = F.upper(F.trim(F.col("claim_type")))
    kind = (F.when(rx_flag("claim_type") == 1, "RX")
            .when(kind_src.isin("P", "I"), kind_src).otherwise("OTHER"))
    day = utc_date("received_at")
    lag = F.datediff(day, F.col("svc"))
    rows = served.select(day.alias("delivery_date"), kind.alias("claim_kind"), lag.alias("lag"))
    return rows.groupBy("delivery_date", "claim_kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").alias("max_lag_days"),
        F.count(F.when(F.col("lag") > 90, 1)).alias("late_rows"),
    )


def orphan_claim_lines(current_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Current lines whose claim id has no header."""
    return current_lines.join(headers.select("claim_id"), "claim_id", "left_anti").select(
        "claim_id", "service_line_number", "line_charge", "source_file", "received_at")


def denial_rate_by_payer_month(fact_line: DataFrame, fact_header: DataFrame) -> DataFrame:
    """Lines, denied lines, denial rate and denied charge per payer and service month."""
    lines = fact_line.filter(F.col("line_paid_imputed_flag") == 0)
    denied = (F.col("line_paid") == 0) & (F.col("line_charge") > 0)
    per_claim = lines.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(denied, 1)).alias("denied_lines"),
        F.sum(F.when(denied, F.col("line_charge"))).alias("denied_charge"),
    )
    header = fact_header.select("claim_id", "payer_key", year_month("service_from_date").alias("year_month"))
    g = per_claim.join(header, "claim_id", "inner").groupBy("payer_key", "year_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("denied_lines").cast("bigint").alias("denied_lines"),
        F.coalesce(F.sum("denied_charge"), F.lit(0)).cast(MONEY_SUM).alias("denied_charge"),
    )
    return g.select("payer_key", "year_month", "lines", "denied_lines",
                    (F.col("denied_lines") / F.col("lines")).cast("double").alias("denial_rate"),
                    "denied_charge")


def pharmacy_spend_by_payer_month(pharmacy: DataFrame) -> DataFrame:
    """Fills, claims and money per payer and fill month."""
    money = ["billed_amount", "allowed_amount", "paid_amount", "member_cost_share"]
    per_claim = pharmacy.groupBy(F.trim("payer_type").alias("payer_type"),
                                 year_month("fill_date").alias("fill_month"), "claim_id").agg(
        F.count(F.lit(1)).alias("fills"),
        *[F.sum(c).alias(c) for c in money],
        F.sum("days_supply").alias("days_supply"),
    )
    return per_claim.groupBy("payer_type", "fill_month").agg(
        F.sum("fills").cast("bigint").alias("fills"),
        F.count("claim_id").alias("claims"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in money],
        F.coalesce(F.sum("days_supply"), F.lit(0)).cast("bigint").alias("days_supply"),
    )


def pmpm_by_payer_month(fact_membership: DataFrame, mart: DataFrame) -> DataFrame:
    """Paid per member month and claims per thousand member months, per payer and month.

    Both inputs are stacked and summed by (payer, month) in one aggregate, so
    a pair present on one side only counts zero on the other.
    """
    mm = fact_membership.select(
        "payer_key", year_month("year_month_date").alias("year_month"),
        F.col("member_count").cast("bigint").alias("member_months"),
        F.lit(0).cast("bigint").alias("claims_cnt"), F.lit(0).cast(MONEY_SUM).alias("paid_amount"))
    spend = mart.select("payer_key", "year_month", F.lit(0).cast("bigint").alias("member_months"),
                        "claims_cnt", F.col("paid_amount").cast(MONEY_SUM).alias("paid_amount"))
    both = mm.unionByName(spend).filter(F.col("payer_key").isNotNull() & F.col("year_month").isNotNull())
    g = both.groupBy("payer_key", "year_month").agg(
        F.sum("member_months").cast("bigint").alias("member_months"),
        F.sum("claims_cnt").cast("bigint").alias("claims_cnt"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("paid_amount"),
    )
    mmc = F.col("member_months")
    return g.select(
        "payer_key", "year_month", "member_months", "claims_cnt", "paid_amount",
        F.when(mmc != 0, F.col("paid_amount").cast("double") / mmc).alias("pmpm_paid"),
        F.when(mmc != 0, F.col("claims_cnt").cast("double") * 1000 / mmc).alias("claims_per_1000"),
    )


def approx_distinct_members_by_payer_month(headers: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Distinct members with a claim per payer and service month, estimated with a HyperLogLog sketch.

    The sketch merges map-side, so a payer or month holding most claims never
    needs its members gathered in one place.  With 2^14 registers the standard
    error is under 1%.  A group whose claims name no member counts 0.
    """
    member = F.when(~is_blank("member_id"), F.col("member_id"))
    sketched = headers.groupBy("payer_type", year_month("service_from_date").alias("year_month")).agg(
        F.hll_sketch_agg(member, log2_registers).alias("sketch"))
    return sketched.select("payer_type", "year_month", F.coalesce(
        F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("members_estimate"))


def approx_charge_quantiles_by_procedure(current_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile charge per procedure from mergeable quantile sketches."""
    lines = current_lines.filter(F.col("line_charge").isNotNull() & F.col("procedure_code").isNotNull())
    g = lines.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("line_charge", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("procedure_code", "lines", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                                 for i, n in enumerate(["p50", "p90", "p99"])])


def provider_cost_outliers(header_view: DataFrame, min_claims: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Providers whose average paid per claim is far from same-specialty peers."""
    prov = header_view.filter(F.col("RENDERING_NPI").isNotNull()).groupBy("RENDERING_NPI").agg(
        F.count(F.lit(1)).alias("claims"),
        (F.sum("LINE_PAID").cast("double") / F.count(F.lit(1))).alias("avg_paid"),
        F.max("PROVIDER_SPECIALTY").alias("provider_specialty"),
    )
    qualified = prov.filter((F.col("claims") >= min_claims) & F.col("provider_specialty").isNotNull())
    peers = qualified.groupBy("provider_specialty").agg(
        F.avg("avg_paid").alias("peer_mean"), F.stddev_pop("avg_paid").alias("peer_std"),
        F.count(F.lit(1)).alias("peers"))
    out = qualified.join(peers, "provider_specialty", "inner")
    z = F.when((F.col("peer_std") != 0) & (F.col("peers") >= 2),
               (F.col("avg_paid") - F.col("peer_mean")) / F.col("peer_std"))
    return out.select(
        F.col("RENDERING_NPI").alias("rendering_npi"), "provider_specialty", "claims", "avg_paid",
        "peer_mean", "peer_std", z.alias("z"),
    ).withColumn("outlier", F.coalesce(F.abs(F.col("z")) > F.lit(z_limit), F.lit(False)))
