"""Jobs shuffle a claim's rows once, start fits from stored rows, and leave no shuffle files of finished queries."""

from __future__ import annotations

import glob
import os

import pytest

from claimforge.operators import facts, membership, reports
from claimforge.plans.warehouse import Warehouse
from claimforge.sources.raw import RAW_SCHEMAS
from claimforge.sources.tables import LayerStore, kept_together, session_setting, shuffles_dropped

# made-up deliveries: two claims, the first with two lines and two diagnoses
ROWS = {
    "claim_headers": [{"claim_id": c, "member_id": "M1", "payer_type": "Medicare", "rendering_npi": n, "service_from_date": f"{y}-03-04"}
                      for c, n, y in (("C1", "N1", 2024), ("C2", "N2", 2025))],
    "claim_lines": [{"claim_id": c, "service_line_number": n, "procedure_code": "P1", "line_charge": "10", "line_paid": "8"}
                    for c, n in (("C1", "1"), ("C1", "2"), ("C2", "1"))],
    "claim_diagnoses": [{"claim_id": c, "diagnosis_seq": s, "diagnosis_code": d} for c, s, d in (("C1", "1", "A1"), ("C1", "2", "B2"), ("C2", "1", "A1"))],
    "enrollments": [{"member_id": "M1", "gender": "F", "birth_date": "1980-01-01", "eligibility_start_date": "2024-01-01"}],
    "providers": [{"rendering_npi": n, "provider_specialty": "Surgery"} for n in ("N1", "N2")],
    "payers": [{"payer_id": 1, "payer_name": "Medicare"}],
    "diagnosis_codes": [{"diagnosis_code": "A1"}, {"diagnosis_code": "B2"}],
    "procedure_codes": [{"hcpc": "P1"}], "revenue_codes": [{"revenue_code": "0100"}], "place_codes": [{"Place_of_Service_Code": "11"}],
}


@pytest.fixture
def warehouse(spark, tmp_path):
    raw = {}
    for name, rows in ROWS.items():
        columns = [c.split(" ")[0] for c in RAW_SCHEMAS[name].split(", ")]
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}")
        raw[name] = spark.read.parquet(f"{tmp_path}/{name}")
    return Warehouse(spark, raw=raw)


REPORTS = {
    "top_procedures_by_spend": (lambda wh: reports.top_procedures_by_spend(
        wh.claim_diagnosis_links, wh.lines_by_claim_key, wh.dim_procedure_codes), [("P1", 50)]),
    "top_procedures_by_avg_cost": (lambda wh: reports.top_procedures_by_avg_cost(
        wh.claim_diagnosis_links, wh.lines_by_claim_key, wh.dim_procedure_codes), [("P1", 50)]),
    "top_diagnoses_by_avg_cost": (lambda wh: reports.top_diagnoses_by_avg_cost(
        wh.dim_diagnosis_codes, wh.claim_diagnosis_links, wh.lines_by_claim_key), [("A1", 30), ("B2", 20)]),
    "diagnosis_spend_rows": (lambda wh: reports.diagnosis_spend_rows(
        wh.dim_diagnosis_codes, wh.claim_diagnosis_links, wh.header_keys.select("claim_fact_header_key", "claim_id"), wh.fact_claim_line),
                             [("A1", 10)] * 3 + [("B2", 10)] * 2),
}


@pytest.mark.parametrize("name", REPORTS)
def test_claims_are_shuffled_once(spark, warehouse, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        build, expected = REPORTS[name]
        found = build(warehouse)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(claim_fact_header_key" not in plan
        # lines and diagnoses once each; headers are grouped by their trimmed id
        assert plan.count("Exchange hashpartitioning(claim_id") == 2
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r[1 if "Title" in found.columns else 0], r["line_charge"]) for r in rows) == expected


@pytest.mark.parametrize("name", REPORTS)
def test_claims_are_not_broadcast(warehouse, name):
    """However small the files look, only code sets are sent whole to every machine."""
    build, expected = REPORTS[name]
    found = build(warehouse)
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [claim_id" in line]
    assert len(joins) >= 2 and all("SortMergeJoin" in line for line in joins)
    assert sorted((r[1 if "Title" in found.columns else 0], r["line_charge"]) for r in found.collect()) == expected


def test_stored_tables_are_compressed_well(spark, tmp_path):
    assert LayerStore(spark, str(tmp_path)).overwrite(spark.range(3), "silver", "numbers") == 3
    assert glob.glob(f"{tmp_path}/silver/numbers/*.zstd.parquet")


def test_stored_claims_are_joined_without_a_shuffle(spark, warehouse, tmp_path):
    """Layer tables written in buckets of claims are read back in them, also by a later session that knows only the path."""
    store = LayerStore(spark, str(tmp_path / "it's a store"))
    assert store.overwrite(warehouse.clean_lines, "silver", "lines", ("claim_id", 3)) == 3
    assert store.overwrite(warehouse.headers, "silver", "headers", ("claim_id", 3)) == 2
    assert store.overwrite(warehouse.headers, "silver", "headers", ("claim_id", 3)) == 2
    assert store.buckets("silver", "headers", "claim_id") == 3
    lines, headers = (store.read("silver", name, together="claim_id") for name in ("lines", "headers"))
    joined = facts.by_claim(lines).join(headers.select("claim_id", "member_id"), "claim_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["claim_id"], r["service_line_number"], r["member_id"]) for r in joined.collect()) == [
        ("C1", 1, "M1"), ("C1", 2, "M1"), ("C2", 1, "M1")]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("claimforge_")]


def test_parties_looked_up_before_describe_the_same_claims(warehouse):
    dims = warehouse.dim_payers, warehouse.dim_members, warehouse.dim_providers.filter("rendering_npi = 'N1'"), warehouse.dim_place_of_service
    parties = kept_together(facts.claim_parties(warehouse.headers, *dims[1:3]), "claim_id", 2)
    direct = facts.described_claims(warehouse.headers, *dims)
    found = facts.described_claims(warehouse.headers, *dims, parties)
    assert sorted(found.select(*direct.columns).collect()) == sorted(direct.collect())
    assert {r["claim_id"]: r["provider_key"] is None for r in found.collect()} == {"C1": False, "C2": True}


def test_member_keys_are_not_shuffled(spark, warehouse):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        spans = warehouse.enrollments.selectExpr("* EXCEPT (eligibility_end_date)", "date'2024-03-31' AS eligibility_end_date")
        fact = facts.fact_membership(membership.expand_member_months(spans), warehouse.dim_members, warehouse.dim_payers)
        top = fact._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
        assert "sha2(" in top
        assert {r["member_key"] for r in fact.collect()} == {r["member_key"] for r in warehouse.dim_members.collect()}
