"""Silver layer: clean, type and de-duplicate raw deliveries.

Raw tables arrive with every value as text.  Cleaning trims outer spaces,
upper-cases codes, reads numbers and dates leniently (bad values become null,
rows are kept), diverts rows without their required keys, and keeps one
current version per business key where deliveries re-send rows.
All of it is row-local except the de-duplication, which is one grouped
aggregate per table (see ``operators.dedupe``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.functions import clean_text, is_blank, parse_date, rx_flag, to_int, to_money
from claimforge.operators.dedupe import latest_version

REJECT_MISSING_KEY = "MISSING_REQUIRED_KEY"

# Money columns of the medical and pharmacy layouts, read as decimal(18,2).
MONEY_COLUMNS = (
    "line_charge", "line_allowed", "line_paid",
    "paid_amount", "billed_amount", "allowed_amount", "member_cost_share",
)
# Count columns read as int.
COUNT_COLUMNS = ("units", "quantity", "days_supply", "service_line_number", "diagnosis_seq")
# Code columns that are upper-cased after trimming.
CODE_COLUMNS = ("diagnosis_code", "procedure_code", "revenue_code", "place_of_service_code", "ndc")
# Date columns of all layouts.
DATE_COLUMNS = (
    "service_from_date", "service_to_date", "birth_date", "eligibility_start_date",
    "eligibility_end_date", "fill_date", "paid_date", "admission_date", "discharge_date",
)
# Year columns read as int.
YEAR_COLUMNS = ("year", "enroll_year")

# Brings the rows of a table with equal values of a column together.
Gather = Callable[[DataFrame, str], DataFrame]

# Default reference date for member age.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)


# Lineage columns copied as delivered.
LINEAGE_COLUMNS = ("source_file",)


def trim_strings(df: DataFrame, keep: Iterable[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Trim outer spaces of every string column but the lineage ones, in one projection."""
    return df.withColumns({c: clean_text(c) for c, t in df.dtypes if t == "string" and c not in keep})


def upper_codes(df: DataFrame, cols: Iterable[str] = CODE_COLUMNS) -> DataFrame:
    """Upper-case the code columns that exist."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.upper(c) for c in present})


def type_columns(df: DataFrame) -> DataFrame:
    """Type the known money, count, date and year columns that exist.

    Unreadable values become null; no row is dropped.  Columns already typed
    are left as they are.
    """
    types = dict(df.dtypes)
    changes: dict[str, Column] = {}
    for c in df.columns:
        if types[c] != "string":
            continue
        if c in MONEY_COLUMNS:
            changes[c] = to_money(c)
        elif c in COUNT_COLUMNS or c in YEAR_COLUMNS:
            changes[c] = to_int(c)
        elif c in DATE_COLUMNS:
            changes[c] = parse_date(c)
    return df.withColumns(changes)


def missing_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """True when any of the required keys present in ``df`` is null or blank."""
    present = [k for k in keys if k in df.columns]
    if not present:
        return F.lit(False)
    cond = is_blank(present[0])
    for k in present[1:]:
        cond = cond | is_blank(k)
    return cond


def with_reject_reason(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reject_reason``: MISSING_REQUIRED_KEY when a required key is blank."""
    return df.withColumn("reject_reason", F.when(missing_key(df, keys), F.lit(REJECT_MISSING_KEY)))


def split_rejects(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, rejects): rejects lack a required key and carry ``reject_reason``."""
    flagged = with_reject_reason(df, keys)
    clean = flagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = flagged.filter(F.col("reject_reason").isNotNull())
    return clean, rejects


def quarantine_missing_keys(raw: DataFrame, keys: Sequence[str] = ("claim_id", "member_id")) -> DataFrame:
    """Raw rows lacking a required key, unchanged, with their reject reason."""
    return raw.filter(missing_key(raw, keys)).withColumn("reject_reason", F.lit(REJECT_MISSING_KEY))


# ---------------------------------------------------------------- claim lines

LINE_COLUMNS = (
    "claim_id", "service_line_number", "procedure_code", "units", "revenue_code",
    "line_charge", "line_allowed", "line_paid", "source_file", "received_at",
)


def clean_claim_lines(raw: DataFrame) -> DataFrame:
    """Typed claim lines, one per raw row, with ``reject_reason`` for blank claim ids."""
    cols = [c for c in LINE_COLUMNS if c in raw.columns]
    typed = type_columns(upper_codes(trim_strings(raw.select(*cols))))
    return with_reject_reason(typed, ["claim_id"])


def current_claim_lines(clean_lines: DataFrame, first_arrival: bool = False, gather: Gather = DataFrame.repartition) -> DataFrame:
    """Current version of each (claim_id, service_line_number) among clean lines.

    The latest ``received_at`` wins, then the greater ``source_file``, then the
    greater remaining values; ``version_count`` counts the clean rows of the key.
    With ``first_arrival``, ``first_received_at`` tells when the first of them came.
    A claim's lines are brought together first: sums per claim and joins on the
    claim then need no second shuffle.
    """
    lines = clean_lines
    if "reject_reason" in lines.columns:
        lines = lines.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    return latest_version(
        gather(lines, "claim_id"), ["claim_id", "service_line_number"], ["received_at", "source_file"], "version_count",
        {"first_received_at": F.min("received_at")} if first_arrival else None,
    )


# -------------------------------------------------------------- claim headers

HEADER_COLUMNS = (
    "claim_id", "member_id", "claim_type", "payer_type", "service_from_date", "service_to_date",
    "place_of_service_code", "billing_npi", "rendering_npi", "provider_specialty",
    "taxonomies_id", "year", "source_file", "received_at",
)


def current_claim_headers(raw: DataFrame, gather: Gather | None = None) -> DataFrame:
    """Current, typed version of each claim header; blank claim ids are left out.

    The current version is the raw row with the latest ``received_at``, then the
    greater ``source_file``, then the greater raw values in table order.
    ``version_count`` counts the raw rows of the claim.
    """
    keyed = raw.filter(~is_blank("claim_id")).withColumn("__claim", clean_text("claim_id"))
    if gather:
        keyed = gather(keyed, "__claim")
    current = latest_version(keyed, ["__claim"], ["received_at", "source_file"], "version_count")
    # claim_id is the grouping key itself: joins on it then need no second shuffle
    current = current.drop("claim_id").withColumnRenamed("__claim", "claim_id")
    typed = type_columns(upper_codes(trim_strings(current, [*LINEAGE_COLUMNS, "claim_id"]), ["place_of_service_code"]))
    return typed.select(*[c for c in HEADER_COLUMNS if c in typed.columns],
                        *[c for c in raw.columns if c not in HEADER_COLUMNS], "version_count")


def headers_without_member(raw: DataFrame) -> DataFrame:
    """Raw header rows with a claim id but no member id, with their reject reason; they also stay in the clean headers."""
    return quarantine_missing_keys(raw.filter(~is_blank("claim_id")), ["member_id"])


def rejected_claim_headers(raw: DataFrame) -> DataFrame:
    """Raw header rows without a claim id, with their reject reason."""
    return quarantine_missing_keys(raw, ["claim_id"])


# ------------------------------------------------------------------ denials


def latest_denial_notices(raw: DataFrame) -> DataFrame:
    """claim_id, service_line_number and denial_code of each denied line, by its latest notice.

    Of notices that arrived together, the greatest code counts.  Notices that
    name no line are left out.
    """
    notices = raw.select(clean_text("claim_id").alias("claim_id"), to_int("service_line_number").alias("service_line_number"),
                         F.struct("received_at", F.upper(clean_text("denial_code")).alias("code")).alias("notice"))
    named = notices.filter(~is_blank("claim_id") & F.col("service_line_number").isNotNull())
    return named.groupBy("claim_id", "service_line_number").agg(F.max("notice")["code"].alias("denial_code"))


# ---------------------------------------------------------- claim diagnoses


def clean_claim_diagnoses(raw: DataFrame, gather: Gather = DataFrame.repartition) -> DataFrame:
    """Trimmed, typed diagnosis rows; exact repeats merged, earliest receipt kept.

    A claim's rows are brought together first, as with claim lines.
    """
    typed = type_columns(upper_codes(trim_strings(raw), ["diagnosis_code"]))
    typed = typed.filter(~is_blank("claim_id"))
    return (
        gather(typed, "claim_id").groupBy("claim_id", "diagnosis_seq", "diagnosis_code")
        .agg(F.min("source_file").alias("source_file"), F.min("received_at").alias("received_at"))
    )


# ---------------------------------------------------------------- enrollments

ENROLLMENT_COLUMNS = (
    "member_id", "gender", "birth_date", "age", "state", "zip3", "payer_type",
    "eligibility_start_date", "eligibility_end_date", "enroll_year", "source_file", "received_at",
)


def member_age(birth: Column | str, as_of: _dt.date | Column) -> Column:
    """Absolute days between birth and ``as_of`` over 365.25, as a double."""
    b = F.col(birth) if isinstance(birth, str) else birth
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return (F.abs(F.datediff(ref, b)) / F.lit(365.25)).cast("double")


def clean_enrollments(raw: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct raw enrolment rows, trimmed and typed, with member age."""
    typed = type_columns(trim_strings(raw.dropDuplicates()))
    typed = typed.withColumn("age", member_age("birth_date", as_of))
    return typed.select(*[c for c in ENROLLMENT_COLUMNS if c in typed.columns])


# ------------------------------------------------------------ pharmacy claims

PHARMACY_COLUMNS = (
    "claim_id", "member_id", "claim_type", "payer_type", "ndc", "fill_date", "paid_date",
    "quantity", "days_supply", "billed_amount", "allowed_amount", "paid_amount",
    "member_cost_share", "pharmacy_npi", "is_rx_claim", "source_file", "received_at",
)


def clean_pharmacy_claims(raw: DataFrame, gather: Gather | None = None) -> DataFrame:
    """Distinct raw pharmacy rows, trimmed and typed, with the pharmacy flag."""
    if gather:
        raw = gather(raw, "claim_id")
    typed = type_columns(upper_codes(trim_strings(raw.dropDuplicates()), ["ndc"]))
    typed = typed.withColumn("is_rx_claim", rx_flag("claim_type"))
    return typed.select(*[c for c in PHARMACY_COLUMNS if c in typed.columns])
