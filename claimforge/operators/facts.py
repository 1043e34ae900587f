"""Gold facts and the claim-to-diagnosis bridge.

Lookups into the code sets (payers, places, procedures, revenue and diagnosis
codes) broadcast the code set: their size is fixed by the coding systems, not
by claim volume.  Lookups into members and providers, which grow with the
data, are left to Spark's size-checked join selection; adaptive execution
splits a skewed key (one hospital rendering a large share of claims) at run
time.  Every lookup side is unique on its join key, so lookups never add or
drop fact rows.

Claims, their lines and their diagnoses are never broadcast to each other: the
size of their compressed files says little about the memory that they take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions import hash_key, line_key, rx_flag

MEASURES = ("line_paid", "line_allowed", "line_charge", "units")


def _date_key(col: str) -> F.Column:
    return F.date_format(F.col(col), "yyyyMMdd").cast("int")


def by_claim(df: DataFrame) -> DataFrame:
    """``df`` to be joined on the claim where both sides are kept together by it, never by sending it whole to every machine."""
    return df.hint("merge")


def spread_key(key: str, unique: str) -> F.Column:
    """A join key whose null or blank values are replaced by distinct values that never match.

    Rows without a lookup key cannot find a partner, but left as null or ''
    they would all hash to one shuffle partition; tagging them with the
    row's own unique id (behind a NUL character no real key starts with)
    spreads them evenly at no extra cost.
    """
    k = F.col(key)
    return F.when(k.isNull() | (F.trim(k) == ""), F.concat(F.lit("\u0000"), F.col(unique))).otherwise(k)


#: Attributes of a claim's payer, place, member and provider.
CLAIM_ATTRIBUTES = {
    "payer": ("payer_type",),
    "place_of_service": ("place_of_service_code", "place_of_service_name", "place_of_service_description"),
    "member": ("member_id", "gender", "age"),
    "provider": ("rendering_npi", "billing_npi", "taxonomies", "provider_specialty"),
}
HEADER_FACT = ("claim_id", "claim_fact_header_key", "payer_key", "member_key", "provider_key", "place_of_service_key", "date_key",
               "service_from_date", "service_to_date", "is_rx_claim", "claim_type")


def _look_up(claims: DataFrame, dimension: DataFrame, name: str, value: str, key: str, small: bool) -> DataFrame:
    """Add ``<name>_key`` and the attributes of the dimension's row whose ``key`` equals the claims' ``value``; both may be null.

    Code sets are broadcast.  Members and providers grow with the data and are
    joined by shuffle; claims that name none are spread over all partitions.
    """
    held = [F.col(c).alias(f"__{c}") for c in CLAIM_ATTRIBUTES[name]]
    side = dimension.select(F.col(key).alias("__match"), F.col(f"{name}_key").alias("__key"), *held)
    if small:
        joined = claims.withColumn("__match", F.col(value)).join(F.broadcast(side), "__match", "left")
    else:
        joined = claims.withColumn("__match", spread_key(value, "claim_id")).join(side, "__match", "left")
    found = joined.withColumns({f"{name}_key": F.col("__key"), **{c: F.col(f"__{c}") for c in CLAIM_ATTRIBUTES[name]}})
    return found.drop("__match", "__key", *[f"__{c}" for c in CLAIM_ATTRIBUTES[name]])


def claim_parties(headers: DataFrame, dim_members: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """claim_id and the attributes of each current claim's member and provider, null where they are unknown.

    Only ids are shuffled to the members and providers, not whole claims or long hash keys.
    """
    h = headers.select("claim_id", "member_id", "rendering_npi")
    h = _look_up(h, dim_members, "member", "member_id", "member_id", small=False)
    h = _look_up(h, dim_providers, "provider", "rendering_npi", "rendering_npi", small=False)
    return h.drop("member_key", "provider_key")


def described_claims(headers: DataFrame, dim_payers: DataFrame, dim_members: DataFrame, dim_providers: DataFrame,
                     dim_place: DataFrame, parties: DataFrame | None = None) -> DataFrame:
    """One row per current claim: the header fact's columns and the attributes of what its keys name.

    Each dimension is looked up once, by the value that the claim was delivered with.
    Members and providers may have been looked up before: ``parties`` are then the rows of ``claim_parties``.
    """
    h = headers.select("claim_id", "member_id", "payer_type", "rendering_npi", "place_of_service_code",
                       "service_from_date", "service_to_date", "claim_type")
    h = _look_up(h, dim_payers.dropDuplicates(["payer_type"]), "payer", "payer_type", "payer_type", small=True)
    h = _look_up(h, dim_place, "place_of_service", "place_of_service_code", "place_of_service_code", small=True)
    if parties is None:
        h = _look_up(h, dim_members, "member", "member_id", "member_id", small=False)
        h = _look_up(h, dim_providers, "provider", "rendering_npi", "rendering_npi", small=False)
    else:
        h = h.drop("member_id", "rendering_npi").join(by_claim(parties), "claim_id").withColumns({
            f"{name}_key": F.when(F.col(value).isNotNull(), hash_key(value))
            for name, value in (("member", "member_id"), ("provider", "rendering_npi"))})
    return h.withColumns({"claim_fact_header_key": hash_key("claim_id"), "date_key": _date_key("service_from_date"),
                          "is_rx_claim": rx_flag("claim_type")})


def describe_stored_claims(fact_header: DataFrame, dim_payers: DataFrame, dim_members: DataFrame, dim_providers: DataFrame,
                           dim_place: DataFrame) -> DataFrame:
    """The same columns for a header fact that was stored before: its keys are looked up."""
    h = _look_up(fact_header, dim_payers.dropDuplicates(["payer_key"]), "payer", "payer_key", "payer_key", small=True)
    h = _look_up(h, dim_place, "place_of_service", "place_of_service_key", "place_of_service_key", small=True)
    h = _look_up(h, dim_members, "member", "member_key", "member_key", small=False)
    return _look_up(h, dim_providers, "provider", "provider_key", "provider_key", small=False)


def fact_claim_header(
    headers: DataFrame,
    dim_payers: DataFrame,
    dim_members: DataFrame,
    dim_providers: DataFrame,
    dim_place: DataFrame,
) -> DataFrame:
    """One row per current claim with its dimension keys, date key and pharmacy flag."""
    return described_claims(headers, dim_payers, dim_members, dim_providers, dim_place).select(*HEADER_FACT)


def header_keys(headers: DataFrame, dim_payers: DataFrame) -> DataFrame:
    """The header fact's key columns without its member, provider and place lookups.

    One row per current claim (like the header fact): claim_id,
    claim_fact_header_key, date_key, service_from_date and payer_key.  Jobs
    that need only these skip building the larger dimensions.
    """
    payers = F.broadcast(dim_payers.select("payer_type", "payer_key").dropDuplicates(["payer_type"]))
    return headers.select("claim_id", "payer_type", "service_from_date").join(payers, "payer_type", "left").select(
        "claim_id", hash_key("claim_id").alias("claim_fact_header_key"),
        _date_key("service_from_date").alias("date_key"), "service_from_date", "payer_key")


def impute_with_flags(df: DataFrame, cols=MEASURES) -> DataFrame:
    """For each measure: a null becomes zero and ``<c>_imputed_flag`` is 1."""
    types = dict(df.dtypes)
    changes = {}
    for c in cols:
        if c not in types:
            continue
        changes[f"{c}_imputed_flag"] = F.when(F.col(c).isNull(), 1).otherwise(0)
        changes[c] = F.coalesce(F.col(c), F.lit(0).cast(types[c]))
    # flags first so they read the original nulls
    flagged = df.withColumns({k: v for k, v in changes.items() if k.endswith("_imputed_flag")})
    return flagged.withColumns({k: v for k, v in changes.items() if not k.endswith("_imputed_flag")})


def fact_claim_line(
    current_lines: DataFrame,
    fact_header: DataFrame,
    dim_procedures: DataFrame,
    dim_revenue: DataFrame,
) -> DataFrame:
    """One row per current line with header, date, procedure and revenue keys.

    Orphan lines (no header) stay with null header keys.  Measures are imputed
    with flags.
    """
    header = fact_header.select("claim_id", "claim_fact_header_key", "date_key")
    procs = F.broadcast(dim_procedures.select("procedure_code", "procedure_code_key"))
    revs = F.broadcast(dim_revenue.select("revenue_code", "revenue_code_key"))
    joined = (
        current_lines.join(procs, "procedure_code", "left")
        .join(revs, "revenue_code", "left")
        .join(by_claim(header), "claim_id", "left")
    )
    imputed = impute_with_flags(joined)
    return imputed.select(
        line_key("claim_id", "service_line_number").alias("claim_fact_line_key"),
        "claim_fact_header_key", "date_key", "claim_id", "service_line_number",
        "procedure_code_key", "revenue_code_key",
        *MEASURES,
        *[f"{c}_imputed_flag" for c in MEASURES],
    )


def lines_with_keys(lines: DataFrame, dim_procedures: DataFrame, dim_revenue: DataFrame) -> DataFrame:
    """Lines with procedure and revenue keys and claim_fact_header_key = hash of claim_id.

    Unlike the line fact, the claim key is not looked up in the headers, so
    it is set for orphan lines too.
    """
    procs = F.broadcast(dim_procedures.select("procedure_code", "procedure_code_key"))
    revs = F.broadcast(dim_revenue.select("revenue_code", "revenue_code_key"))
    return (lines.join(procs, "procedure_code", "left").join(revs, "revenue_code", "left")
            .withColumn("claim_fact_header_key", hash_key("claim_id")))


#: Columns of the claim-to-diagnosis bridge.
BRIDGE = ("claim_fact_header_key", "date_key", "diagnosis_code_key", "diagnosis_seq")


def claim_diagnosis_links(
    diagnoses: DataFrame,
    fact_header: DataFrame,
    dim_diagnosis: DataFrame,
) -> DataFrame:
    """The bridge's rows with their ``claim_id``, by which they join lines and headers without another shuffle."""
    codes = F.broadcast(dim_diagnosis.select("diagnosis_code", "diagnosis_code_key"))
    header = fact_header.select("claim_id", "claim_fact_header_key", "date_key")
    return (
        diagnoses.select("claim_id", "diagnosis_seq", "diagnosis_code")
        .join(codes, "diagnosis_code", "inner")
        .join(by_claim(header), "claim_id", "inner")
        .select("claim_id", *BRIDGE)
    )


def bridge_claim_diagnosis(diagnoses: DataFrame, fact_header: DataFrame, dim_diagnosis: DataFrame) -> DataFrame:
    """Claim-to-diagnosis links; unknown claims and unknown codes are dropped."""
    return claim_diagnosis_links(diagnoses, fact_header, dim_diagnosis).select(*BRIDGE)


def fact_membership(member_months: DataFrame, dim_members: DataFrame, dim_payers: DataFrame) -> DataFrame:
    """Member-month fact: member and payer keys, month and a count of one.

    A member's key is made from the id after the lookup, so that no long hash keys are shuffled.
    """
    payers = F.broadcast(dim_payers.select("payer_type", "payer_key").dropDuplicates(["payer_type"]))
    members = dim_members.select("member_id")
    return (
        member_months.select("member_id", "payer_type", "Date_ID")
        .join(members, "member_id", "inner")
        .join(payers, "payer_type", "left")
        .select(hash_key("member_id").alias("member_key"), "payer_key", F.col("Date_ID").alias("year_month_date"),
                F.lit(1).alias("member_count"))
    )
