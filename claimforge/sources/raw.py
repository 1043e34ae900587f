"""Access to raw delivery tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.sources.files import ingest_csv

# Delivery tables that grow with the data.
DELIVERY_TABLES = (
    "claim_headers", "claim_lines", "claim_diagnoses", "enrollments", "providers", "pharmacy_claims",
)
# Fixed reference sets.
REFERENCE_TABLES = ("payers", "diagnosis_codes", "procedure_codes", "revenue_codes", "place_codes")

# Expected layout of each raw table: every value is text except the delivery
# file's arrival time and the payer id.
RAW_SCHEMAS = {
    "claim_headers": (
        "claim_id string, member_id string, claim_type string, payer_type string, service_from_date string, "
        "service_to_date string, place_of_service_code string, billing_npi string, rendering_npi string, "
        "provider_specialty string, taxonomies_id string, year string, source_file string, received_at timestamp"),
    "claim_lines": (
        "claim_id string, service_line_number string, procedure_code string, units string, revenue_code string, "
        "line_charge string, line_allowed string, line_paid string, source_file string, received_at timestamp"),
    "claim_diagnoses": (
        "claim_id string, diagnosis_seq string, diagnosis_code string, source_file string, received_at timestamp"),
    "enrollments": (
        "member_id string, gender string, birth_date string, state string, zip3 string, payer_type string, "
        "eligibility_start_date string, eligibility_end_date string, enroll_year string, source_file string, "
        "received_at timestamp"),
    "providers": (
        "rendering_npi string, billing_npi string, provider_name string, provider_specialty string, "
        "taxonomies string"),
    "pharmacy_claims": (
        "claim_id string, member_id string, claim_type string, payer_type string, ndc string, fill_date string, "
        "paid_date string, quantity string, days_supply string, billed_amount string, allowed_amount string, "
        "paid_amount string, member_cost_share string, pharmacy_npi string, source_file string, "
        "received_at timestamp"),
    "line_denials": (
        "claim_id string, service_line_number string, denial_code string, denied_on string, source_file string, "
        "received_at timestamp"),
    "payers": "payer_id bigint, payer_name string",
    "diagnosis_codes": "diagnosis_code string, short_description string, long_description string",
    "procedure_codes": "hcpc string, long_description string, short_description string, coverage_status_code string",
    "revenue_codes": "revenue_code string, description string",
    "place_codes": "Place_of_Service_Code string, Place_of_Service_Name string, Place_of_Service_Description string",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under ``data_dir`` (a local path or a URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with every column that any of its files delivers.

    Expected columns that no file delivers are added as nulls; delivered
    columns that were not expected are kept, after the others.
    """
    return _with_expected(spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name)), name)


def read_raw_csv(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same for a table delivered as headed CSV files in the folder of its name."""
    return _with_expected(ingest_csv(spark, f"{data_dir.rstrip('/')}/{name}"), name)


def _with_expected(df: DataFrame, name: str) -> DataFrame:
    if name not in RAW_SCHEMAS:
        return df
    expected = dict(column.split(" ") for column in RAW_SCHEMAS[name].split(", "))
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in expected.items()],
                     *[c for c in df.columns if c not in expected])
