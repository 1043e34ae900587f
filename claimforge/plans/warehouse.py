"""The layered claims warehouse as lazily built DataFrames.

``Warehouse`` wires the operators together: raw tables feed the silver
tables, which feed the gold star schema, which feeds the reports.  Every
attribute is a DataFrame built on first use, so a job that needs only the
mart never plans the bridge or the views, and Catalyst sees each job as one
plan from the Parquet scans to the result (column pruning and filter
pushdown reach the scans).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators import cleaning, dimensions, facts, membership, reports
from claimforge.sources.raw import read_raw


class Warehouse:
    """Silver and gold tables of one set of raw deliveries.

    ``raw`` may override any raw table by name (for example, to run the
    layers over an in-memory test table).  ``gather(df, column)`` replaces the
    way in which rows of one claim are brought together.
    """

    # Attribute that holds each stored gold table.
    GOLD = {
        "dim_payers": "dim_payers", "dim_members": "dim_members", "dim_providers": "dim_providers",
        "dim_diagnosis_codes": "dim_diagnosis_codes", "dim_procedures_codes": "dim_procedure_codes",
        "dim_revenue_codes": "dim_revenue_codes", "dim_place_of_service": "dim_place_of_service", "dim_date": "dim_date",
        "fact_claim_header": "fact_claim_header", "fact_claim_line": "fact_claim_line",
        "bridge_claim_diagnosis": "bridge_claim_diagnosis", "fact_membership": "fact_membership",
        "mart_payer_month": "mart_payer_month", "fact_claim_header_view": "claim_header_view",
        "fact_claim_line_view": "claim_line_view",
    }

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 as_of: _dt.date = cleaning.DEFAULT_AS_OF,
                 horizon: _dt.date = membership.DEFAULT_HORIZON,
                 raw: dict[str, DataFrame] | None = None,
                 gather: cleaning.Gather | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.horizon = horizon
        self._raw = dict(raw or {})
        self._gather = gather
        self._claims_together = gather or DataFrame.repartition

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.data_dir is None:
                raise ValueError(f"no raw table {name} and no data folder to read it from")
            self._raw[name] = read_raw(self.spark, self.data_dir, name)
        return self._raw[name]

    # ------------------------------------------------------------- silver
    @cached_property
    def claim_lines(self) -> DataFrame:
        """All typed lines, one per raw row, with reject_reason."""
        return cleaning.clean_claim_lines(self.raw("claim_lines"))

    @cached_property
    def clean_lines(self) -> DataFrame:
        return self.claim_lines.filter("reject_reason IS NULL").drop("reject_reason")

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return self.claim_lines.filter("reject_reason IS NOT NULL")

    @cached_property
    def current_lines(self) -> DataFrame:
        return cleaning.current_claim_lines(self.clean_lines, gather=self._claims_together)

    @cached_property
    def dated_lines(self) -> DataFrame:
        """Current lines with ``first_received_at``, the arrival of their first version."""
        return cleaning.current_claim_lines(self.clean_lines, first_arrival=True)

    @cached_property
    def denials(self) -> DataFrame:
        return cleaning.latest_denial_notices(self.raw("line_denials"))

    @cached_property
    def headers(self) -> DataFrame:
        return cleaning.current_claim_headers(self.raw("claim_headers"), self._gather)

    @cached_property
    def rejected_headers(self) -> DataFrame:
        return cleaning.rejected_claim_headers(self.raw("claim_headers"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return cleaning.clean_claim_diagnoses(self.raw("claim_diagnoses"), self._claims_together)

    @cached_property
    def enrollments(self) -> DataFrame:
        return cleaning.clean_enrollments(self.raw("enrollments"), self.as_of)

    @cached_property
    def pharmacy(self) -> DataFrame:
        return cleaning.clean_pharmacy_claims(self.raw("pharmacy_claims"), self._gather)

    # --------------------------------------------------------- dimensions
    @cached_property
    def dim_payers(self) -> DataFrame:
        return dimensions.dim_payers(self.raw("payers"))

    @cached_property
    def dim_members(self) -> DataFrame:
        return dimensions.dim_members(self.enrollments)

    @cached_property
    def dim_providers(self) -> DataFrame:
        return dimensions.dim_providers(self.raw("providers"))

    @cached_property
    def dim_diagnosis_codes(self) -> DataFrame:
        return dimensions.dim_diagnosis_codes(self.raw("diagnosis_codes"))

    @cached_property
    def dim_procedure_codes(self) -> DataFrame:
        return dimensions.dim_procedure_codes(self.raw("procedure_codes"))

    @cached_property
    def dim_revenue_codes(self) -> DataFrame:
        return dimensions.dim_revenue_codes(self.raw("revenue_codes"))

    @cached_property
    def dim_place_of_service(self) -> DataFrame:
        return dimensions.dim_place_of_service(self.raw("place_codes"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.headers)

    # -------------------------------------------------------------- facts
    @cached_property
    def claim_parties(self) -> DataFrame | None:
        """Members and providers of the claims where they were looked up before, else None."""
        return None

    @cached_property
    def described_claims(self) -> DataFrame:
        """The header fact with the attributes of each claim's payer, member, provider and place."""
        return facts.described_claims(self.headers, self.dim_payers, self.dim_members,
                                      self.dim_providers, self.dim_place_of_service, self.claim_parties)

    @cached_property
    def fact_claim_header(self) -> DataFrame:
        return self.described_claims.select(*facts.HEADER_FACT)

    @cached_property
    def header_keys(self) -> DataFrame:
        """Key columns of the header fact (claim and date keys, payer key), one row per claim."""
        return facts.header_keys(self.headers, self.dim_payers)

    @cached_property
    def fact_claim_line(self) -> DataFrame:
        return facts.fact_claim_line(self.current_lines, self.header_keys,
                                     self.dim_procedure_codes, self.dim_revenue_codes)

    @cached_property
    def line_measures(self) -> DataFrame:
        """Current lines with imputed measures and flags, without the fact's key lookups.

        Row for row the line fact's claim_id and measures; jobs that only sum
        money per claim read this and skip the fact's join to the headers.
        """
        return facts.impute_with_flags(self.current_lines)

    @cached_property
    def lines_by_claim_key(self) -> DataFrame:
        """Imputed current lines with procedure and revenue keys and the hashed claim key.

        The key is computed from the claim id without looking the header up,
        so it is also set for orphan lines; reports that join it to the
        diagnosis bridge (whose claims all have headers) drop those lines.
        """
        return facts.lines_with_keys(self.line_measures, self.dim_procedure_codes, self.dim_revenue_codes)

    @cached_property
    def claim_diagnosis_links(self) -> DataFrame:
        """The bridge with claim ids, for reports that join it to lines and headers."""
        return facts.claim_diagnosis_links(self.diagnoses, self.header_keys, self.dim_diagnosis_codes)

    @cached_property
    def bridge_claim_diagnosis(self) -> DataFrame:
        return self.claim_diagnosis_links.select(*facts.BRIDGE)

    @cached_property
    def member_months(self) -> DataFrame:
        return membership.expand_member_months(self.enrollments, self.horizon)

    @cached_property
    def fact_membership(self) -> DataFrame:
        return facts.fact_membership(self.member_months, self.dim_members, self.dim_payers)

    # ------------------------------------------------------ marts, views
    @cached_property
    def mart_payer_month(self) -> DataFrame:
        return reports.mart_payer_month(self.line_measures, self.header_keys)

    @cached_property
    def claim_header_view(self) -> DataFrame:
        return reports.claim_header_view(self.described_claims, self.line_measures)

    @cached_property
    def claim_line_view(self) -> DataFrame:
        return reports.claim_line_view(self.described_claims, self.fact_claim_line, self.dim_procedure_codes,
                                       self.dim_revenue_codes)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The fifteen gold tables by their stored names."""
        return {table: getattr(self, attribute) for table, attribute in self.GOLD.items()}
