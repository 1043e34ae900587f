"""Physical plans: no Python evaluation, no Cartesian products, code sets broadcast, pruned scans."""

from __future__ import annotations

import pytest

from claimforge.plans import jobs

CHECKED = ["mart_payer_month", "gold_fact_claim_header", "gold_fact_claim_line", "claim_line_view",
           "claims_by_dimension", "top_procedures_by_spend", "claims_outside_eligibility",
           "reconcile_financials", "denial_rate_by_payer_month", "gold_bridge_claim_diagnosis"]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", CHECKED)
def test_plan_stays_in_the_jvm(spark, sf001, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plan contains {forbidden}"


def test_code_sets_are_broadcast(spark, sf001, capsys):
    plan = _plan(jobs.gold_fact_claim_line(spark, sf001), capsys)
    assert plan.count("BroadcastExchange") >= 2


def test_scan_reads_only_needed_columns(spark, sf001, capsys):
    plan = _plan(jobs.delivery_lag_profile(spark, sf001), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<claim_id:string,claim_type:string,service_from_date:string,"
                     "received_at:timestamp>"]


def test_batch_filter_reaches_the_scan(spark, sf001, capsys):
    plan = _plan(jobs.select_batch(spark, sf001, batch="claims_lines_20230409.csv"), capsys)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,claims_lines_20230409.csv)]" in plan


def test_breakdowns_read_each_delivery_table_once(spark, sf001, capsys):
    plan = _plan(jobs.claims_by_dimension(spark, sf001), capsys)
    for table in ("claim_lines", "claim_headers", "claim_diagnoses"):
        assert len([line for line in plan.splitlines() if line.startswith("Location") and f"/{table}.parquet" in line]) == 1


def test_a_provider_with_most_claims_is_summed_before_the_lookup(spark, sf001, capsys):
    plan = _plan(jobs.top_providers_by_spend(spark, sf001), capsys)
    tree = plan[:plan.index("(1) ")]
    lookup = next(i for i, line in enumerate(tree.splitlines()) if "Join" in line)
    assert "HashAggregate" in tree.splitlines()[lookup + 1] or "HashAggregate" in "".join(tree.splitlines()[lookup + 1:lookup + 4])


def test_views_look_members_and_providers_up_once(spark, sf001, capsys):
    for view in (jobs.claim_header_view, jobs.claim_line_view):
        plan = _plan(view(spark, sf001), capsys)
        for table in ("enrollments", "providers"):
            assert len([line for line in plan.splitlines() if line.startswith("Location") and f"/{table}.parquet" in line]) == 1


def test_current_headers_are_shuffled_once_for_joins_on_the_claim(spark, sf001):
    from claimforge.operators.cleaning import current_claim_headers
    from claimforge.sources.raw import read_raw

    headers = current_claim_headers(read_raw(spark, sf001, "claim_headers")).select("claim_id", "payer_type")
    lines = read_raw(spark, sf001, "claim_lines").groupBy("claim_id").count()
    plan = headers.hint("merge").join(lines, "claim_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_provider_with_most_claims_is_joined_in_parts(spark):
    from pyspark.sql import functions as F

    from claimforge.operators.facts import fact_claim_header

    # made-up claims; nine in ten are rendered by one hospital
    claims = spark.range(0, 40_000, 1, 8).select(
        F.col("id").cast("string").alias("claim_id"), F.col("id").cast("string").alias("member_id"), F.lit("Medicare").alias("payer_type"),
        F.when(F.col("id") % 10 > 0, "hospital").otherwise(F.col("id").cast("string")).alias("rendering_npi"),
        F.lit("11").alias("place_of_service_code"), F.lit(None).cast("date").alias("service_from_date"),
        F.lit(None).cast("date").alias("service_to_date"), F.lit("I").alias("claim_type"))
    providers = spark.createDataFrame([("hospital", "P1", None, None, None)],
                                      "rendering_npi string, provider_key string, billing_npi string, taxonomies string, provider_specialty string")
    members = spark.createDataFrame([], "member_id string, member_key string, gender string, age double")
    payers = spark.createDataFrame([], "payer_type string, payer_key string")
    places = spark.createDataFrame([], "place_of_service_code string, place_of_service_key string, place_of_service_name string, "
                                       "place_of_service_description string")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        fact = fact_claim_header(claims, payers, members, providers, places)
        assert len([r for r in fact.collect() if r["provider_key"] == "P1"]) == 36_000
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
