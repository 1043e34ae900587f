"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the raw delivery tables under ``data_dir`` and returns its
result as a DataFrame without collecting it, so the caller decides whether to
write, count or display it.  The jobs are thin: the work lives in the
operators and in ``Warehouse``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators import analytics, audit, cleaning, dimensions, membership, models, payments, quality, reports
from claimforge.operators.audit import RUN_LOG_SCHEMA, RunContext
from claimforge.plans import pipeline
from claimforge.plans.warehouse import Warehouse
from claimforge.sources import files, tables
from claimforge.sources.tables import LayerStore, scratch_root


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# ------------------------------------------------------------------- silver

def silver_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed claim lines with their reject reason, one per raw row."""
    return _wh(spark, data_dir).claim_lines


def silver_claim_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each claim line."""
    return _wh(spark, data_dir).current_lines


def silver_claim_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, typed version of each claim header."""
    return _wh(spark, data_dir).headers


def silver_claim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned diagnosis rows without exact repeats."""
    return _wh(spark, data_dir).diagnoses


def silver_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned enrolment spans with member age."""
    return _wh(spark, data_dir).enrollments


def silver_pharmacy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed pharmacy claims with the pharmacy flag."""
    return _wh(spark, data_dir).pharmacy


def quarantine_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim headers lacking a claim or member id, as they stand in the rejects table of a fresh store."""
    store, rows = _store(spark), cleaning.quarantine_missing_keys(_wh(spark, data_dir).raw("claim_headers"))
    store.append_batch(rows, "silver", "claims_rejects", "silver-1-headers")
    return store.read("silver", "claims_rejects").select(*rows.columns)


# --------------------------------------------------------------------- gold

def gold_dim_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_payers


def gold_dim_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_members


def gold_dim_members_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each member's attributes."""
    return dimensions.dim_members_history(_wh(spark, data_dir).enrollments)


def gold_dim_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_providers


def gold_dim_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_diagnosis_codes


def gold_dim_procedure_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_procedure_codes


def gold_dim_revenue_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_revenue_codes


def gold_dim_place_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_place_of_service


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_date


def gold_fact_claim_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_claim_header


def gold_fact_claim_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_claim_line


def gold_bridge_claim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).bridge_claim_diagnosis


def gold_fact_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_membership


# ------------------------------------------------------------ marts, views

def mart_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per payer and service month."""
    return _wh(spark, data_dir).mart_payer_month


def claim_header_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).claim_header_view


def claim_line_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).claim_line_view


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.executive_kpis(wh.fact_claim_header, wh.line_measures)


def claims_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.claims_by_dimension(wh.headers, wh.line_measures, wh.diagnoses,
                                       wh.dim_payers, wh.dim_providers, wh.dim_place_of_service,
                                       wh.dim_procedure_codes, wh.dim_diagnosis_codes)


def diagnosis_spend_rows(spark: SparkSession, data_dir: str, primary_only: bool = False) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.diagnosis_spend_rows(wh.dim_diagnosis_codes, wh.claim_diagnosis_links,
                                        wh.fact_claim_header, wh.fact_claim_line, primary_only)


def top_providers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_providers_by_spend(wh.claim_diagnosis_links, wh.headers,
                                          wh.lines_by_claim_key, wh.dim_providers)


def top_procedures_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_procedures_by_spend(wh.claim_diagnosis_links, wh.lines_by_claim_key, wh.dim_procedure_codes)


def top_procedures_by_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_procedures_by_avg_cost(wh.claim_diagnosis_links, wh.lines_by_claim_key,
                                              wh.dim_procedure_codes)


def top_diagnoses_by_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_diagnoses_by_avg_cost(wh.dim_diagnosis_codes, wh.claim_diagnosis_links, wh.lines_by_claim_key)


def top_primary_diagnoses_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_primary_diagnoses_by_spend(wh.dim_diagnosis_codes, wh.claim_diagnosis_links,
                                                  wh.lines_by_claim_key)


def top_primary_diagnoses_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return reports.top_primary_diagnoses_by_volume(wh.dim_diagnosis_codes, wh.claim_diagnosis_links,
                                                   wh.lines_by_claim_key)


# --------------------------------------------------------------- membership

def expand_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).member_months


def membership_through_year(spark: SparkSession, data_dir: str, last_year: int = 2025) -> DataFrame:
    return membership.membership_through_year(_wh(spark, data_dir).fact_membership, last_year)


def eligibility_window(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    return membership.eligibility_window(_wh(spark, data_dir).enrollments, days)


def enrollment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.enrollment_counts(_wh(spark, data_dir).enrollments)


def member_months_by_payer_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.member_months_by_payer_year(_wh(spark, data_dir).member_months)


def utilizing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.utilizing_members(_wh(spark, data_dir).headers)


def membership_vs_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return membership.membership_vs_utilization(wh.member_months, wh.headers)


def sample_member_cohort(spark: SparkSession, data_dir: str, fraction: float = 0.35,
                         salt: str = "cohort") -> DataFrame:
    return membership.sample_member_cohort(_wh(spark, data_dir).enrollments, fraction, salt)


def member_history(spark: SparkSession, data_dir: str, member_ids: DataFrame | None = None) -> DataFrame:
    """History of a set of members; by default the members of the standard cohort."""
    wh = _wh(spark, data_dir)
    ids = member_ids if member_ids is not None else membership.sample_member_cohort(wh.enrollments)
    return membership.member_history(ids, wh.enrollments, wh.headers, wh.diagnoses, wh.current_lines)


def continuous_enrollment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.continuous_enrollment_spans(_wh(spark, data_dir).enrollments)


def claims_outside_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return membership.claims_outside_eligibility(wh.headers, wh.enrollments)


def member_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.member_care_episodes(_wh(spark, data_dir).headers)


def bucket_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return membership.bucket_place_codes(_wh(spark, data_dir).headers)


# ---------------------------------------------------------------- analytics

def parse_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.parse_service_dates(_wh(spark, data_dir).raw("claim_headers"))


def safe_cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.safe_cast_measures(_wh(spark, data_dir).raw("claim_lines"))


def extract_code_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading digits of raw place codes; fails when no value has a digit."""
    out = analytics.extract_code_digits(_wh(spark, data_dir).raw("claim_headers"))
    if out.isEmpty():
        raise ValueError("extract_code_digits: no place-of-service value contains a digit")
    return out


def reprice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.reprice_lines(wh.current_lines, wh.headers, analytics.rate_table(spark))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.union_batches({"claim_headers": wh.raw("claim_headers"),
                                    "pharmacy_claims": wh.raw("pharmacy_claims")})


def latest_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_batch_id(_wh(spark, data_dir).raw("claim_lines"))


def select_batch(spark: SparkSession, data_dir: str, batch: str = "latest") -> DataFrame:
    return analytics.select_batch(_wh(spark, data_dir).raw("claim_lines"), batch)


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_lag_profile(_wh(spark, data_dir).raw("claim_headers"))


def orphan_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.orphan_claim_lines(wh.current_lines, wh.headers)


def denial_rate_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.denial_rate_by_payer_month(wh.line_measures, wh.header_keys)


def pharmacy_spend_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pharmacy_spend_by_payer_month(_wh(spark, data_dir).pharmacy)


def pmpm_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.pmpm_by_payer_month(wh.fact_membership, wh.mart_payer_month)


def approx_distinct_members_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_members_by_payer_month(_wh(spark, data_dir).headers)


def approx_charge_quantiles_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_charge_quantiles_by_procedure(_wh(spark, data_dir).current_lines)


def provider_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.provider_cost_outliers(_wh(spark, data_dir).claim_header_view)


# ----------------------------------------------------------------- payments

def adjudicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line decided anew: pay or deny, the reason, and the difference to what was paid."""
    wh = _wh(spark, data_dir)
    return payments.adjudicate_claims(wh.current_lines, wh.headers, membership.claims_outside_eligibility(wh.headers, wh.enrollments),
                                      wh.dim_procedure_codes, analytics.rate_table(spark))


def timely_filing_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied lines that arrived after their payer's filing limit."""
    wh = _wh(spark, data_dir)
    return payments.timely_filing_denials(wh.dated_lines, wh.headers, wh.denials)


def late_claims_reserve(spark: SparkSession, data_dir: str, cutoff: _dt.date = payments.DEFAULT_CUTOFF) -> DataFrame:
    """Expected payments for claims that are incurred but not yet received, per payer and service month."""
    wh = _wh(spark, data_dir)
    return payments.late_claims_reserve(wh.dated_lines, wh.header_keys, cutoff)


# ------------------------------------------------------------------ quality

def repair_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that fail their lookup, with the known code that each probably stands for."""
    wh = _wh(spark, data_dir)
    return quality.repair_unmatched_codes(wh.diagnoses, wh.current_lines, wh.headers, wh.dim_diagnosis_codes,
                                          wh.dim_revenue_codes, wh.dim_providers)


def _stored_issues(spark: SparkSession, issues: DataFrame) -> DataFrame:
    """Findings as they stand in the issue log of a fresh store."""
    store, ctx = _store(spark), RunContext("gold-1", _LOAD_TIME)
    store.append_batch(audit.dq_issue_rows(issues, ctx), "gold", "dq_issues", ctx.run_id)
    return store.read("gold", "dq_issues").select(*issues.columns)


def dq_duplicate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that occur more than once, recorded in the issue log."""
    wh = _wh(spark, data_dir)
    return _stored_issues(spark, quality.duplicate_grain_issues(wh.raw("claim_headers"), wh.clean_lines))


def dq_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed lookups per column, those with failures also recorded in the issue log."""
    wh, store = _wh(spark, data_dir), _store(spark)
    store.overwrite(quality.unknown_codes(wh.fact_claim_header, wh.headers, wh.fact_claim_line, wh.current_lines,
                                          wh.diagnoses, wh.dim_diagnosis_codes), "gold", "unknown_codes")
    unknown = store.read("gold", "unknown_codes")
    _stored_issues(spark, quality.unknown_code_issues(unknown))
    return unknown


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.reconcile_row_counts(wh.raw("claim_lines"), wh.claim_lines, wh.current_lines,
                                        wh.fact_claim_line, wh.raw("claim_headers"), wh.headers,
                                        wh.rejected_headers, wh.fact_claim_header)


def reconcile_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return quality.reconcile_financials(wh.current_lines, wh.fact_claim_line, wh.mart_payer_month)


# ------------------------------------------------------- storage and layers

_LOAD_TIME = _dt.datetime(2026, 1, 1)


def _store(spark: SparkSession) -> LayerStore:
    return LayerStore(spark, scratch_root(spark))


def ingest_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the six delivery tables in a fresh bronze store; one audit row per table."""
    return pipeline.ingest_raw_deliveries(spark, data_dir, _store(spark), RunContext("bronze-1", _LOAD_TIME))


def ingest_reference_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land payers and the code sets in a fresh bronze store; one row per bronze column."""
    return pipeline.ingest_reference_sets(spark, data_dir, _store(spark), RunContext("bronze-1", _LOAD_TIME))


def read_layer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze claim lines read back for silver, checked for their lineage columns."""
    store = _store(spark)
    pipeline.ingest_raw_deliveries(spark, data_dir, store, RunContext("bronze-1", _LOAD_TIME), ("claim_lines",))
    return store.read("bronze", "claim_lines", required=("run_id", "ingestion_timestamp"))


def silver_reference_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers, payers, code sets and membership months stored in silver; a profile of their columns."""
    store, bronze = _store(spark), RunContext("bronze-1", _LOAD_TIME)
    pipeline.ingest_raw_deliveries(spark, data_dir, store, bronze, ("providers", "enrollments"))
    pipeline.ingest_reference_sets(spark, data_dir, store, bronze)
    pipeline.store_member_months(spark, store, bronze)
    pipeline.copy_reference_tables(spark, store, RunContext("silver-1", _LOAD_TIME), bronze.run_id)
    return pipeline.profile_reference_tables(store)


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim headers stored, pharmacy claims appended with their wider layout, read back merged."""
    wh = _wh(spark, data_dir)
    path = f"{scratch_root(spark)}/evolving_claims"
    tables.write_counted(wh.raw("claim_headers"), path, mode="overwrite")
    tables.append_evolving(wh.raw("pharmacy_claims"), path)
    return tables.read_evolving(spark, path).select(
        "claim_id", "member_id", "claim_type", "payer_type", "ndc", "fill_date", "service_from_date",
        "source_file", "received_at")


def write_partitioned_by_batch(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Claim lines written partitioned by delivery file; one file read back by its partition.

    The default file is the latest delivery.
    """
    raw = _wh(spark, data_dir).raw("claim_lines")
    path = f"{scratch_root(spark)}/claim_lines_by_file"
    tables.write_partitioned(raw, path, ["source_file"])
    if batch is None:
        batch = analytics.latest_batch_id(raw).first()["source_file"]
    return tables.read_partition(spark, path, raw.schema, "source_file", batch).select(*raw.columns)


def export_gold_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every gold table as headed, gzipped CSV in its own folder; rows written per table."""
    wh = _wh(spark, data_dir)
    out = out_dir or f"{scratch_root(spark)}/gold_csv"
    gold = wh.gold_tables()
    gold["fact_membership"] = membership.membership_through_year(gold["fact_membership"], 2025)
    with tables.shuffles_dropped(spark):
        counts = [(name, files.export_csv(df, f"{out}/{name}")) for name, df in gold.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold over the raw deliveries into a fresh store; rows per gold table."""
    return pipeline.refresh_all_layers(spark, data_dir, _store(spark), _LOAD_TIME)


def run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log of a full bronze, silver and gold load."""
    store = _store(spark)
    pipeline.refresh_all_layers(spark, data_dir, store, _LOAD_TIME)
    return pipeline.read_run_logs(store).select(*[c.split()[0] for c in RUN_LOG_SCHEMA.split(", ")])


def recent_log_entries(spark: SparkSession, data_dir: str, layer: str | None = None, n: int = 50) -> DataFrame:
    """The newest run-log rows of a full load, optionally of one layer."""
    return audit.recent_log_entries(run_audit_log(spark, data_dir), layer, n)


def recent_quality_issues(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The newest issues among the deliveries of claim headers, stored in the gold issue log and read back."""
    store = _store(spark)
    issues = quality.repeated_claims_by_delivery(_wh(spark, data_dir).raw("claim_headers"))
    store.append_batch(issues, "gold", "dq_issues", "deliveries")
    return audit.recent_quality_issues(store.read("gold", "dq_issues"), n)


# Layer tables a complete load is expected to hold.
EXPECTED_TABLES = [
    *[("bronze", t) for t in ("claim_headers", "claim_lines", "claim_diagnoses", "enrollments", "providers",
                              "pharmacy_claims", "membership_month", "payers", "ref_icd10_diagnosis",
                              "ref_hcpcs", "ref_revenue_codes", "ref_place_of_service", "pipeline_run_log")],
    *[("silver", t) for t in ("claims_clean", "claims_rejects", "claims_header", "claims_diagnosis", "members",
                              "pharmacy_claims", "membership_month", "pipeline_run_log")],
    *[("gold", t) for t in (*pipeline.GOLD_TABLES, "dq_issues", "pipeline_run_log")],
]


def table_inventory(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Existence and row counts of the expected layer tables after a full load."""
    store = _store(spark)
    pipeline.refresh_all_layers(spark, data_dir, store, _LOAD_TIME)
    return audit.table_inventory(spark, store, EXPECTED_TABLES, run_id)


# ------------------------------------------------------------------- models

def predict_line_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denial probability for every labelled current line (model fitted on the training split)."""
    wh = _wh(spark, data_dir)
    outside = membership.claims_outside_eligibility(wh.headers, wh.enrollments)
    feats = models.denial_features(wh.current_lines, wh.headers, wh.dim_providers, wh.dim_place_of_service,
                                   wh.dim_payers, outside)
    return models.predict_line_denial(feats)


def predict_line_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected charge of every priced current line (model fitted on the training split)."""
    wh = _wh(spark, data_dir)
    return models.predict_line_charge(models.charge_features(wh.current_lines, wh.headers, wh.dim_providers))


def provider_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers grouped into peer clusters by cost and utilization profile."""
    wh = _wh(spark, data_dir)
    return models.provider_peer_clusters(models.provider_profiles(wh.claim_header_view, wh.claim_line_view))


def member_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected next-year cost per member relative to the average member."""
    wh = _wh(spark, data_dir)
    return models.member_risk_scores(wh.dim_members, wh.headers, wh.diagnoses, wh.fact_claim_line)


def readmissions_by_payer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutional admissions and 30-day readmissions per payer and month."""
    return membership.readmissions_by_payer_month(_wh(spark, data_dir).headers)
