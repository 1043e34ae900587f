"""Learned scores: peer clusters on built profiles, risk scores against a held-out year."""

from __future__ import annotations
from claimforge.plans import jobs
from claimforge.plans.warehouse import Warehouse

# Provider profiles below are made up for the tests.


def test_every_member_has_a_risk_score_from_the_newest_complete_year(spark, sf001):
    members = Warehouse(spark, sf001).dim_members.select("member_id")
    scores = jobs.member_risk_scores(spark, sf001).cache()
    assert scores.count() == members.count() == scores.join(members, "member_id").count()
    assert [r[0] for r in scores.select("feature_year").distinct().collect()] == [2025]
    assert scores.filter("prior_year_paid > 0").count() > 0 and scores.filter("expected_cost is null").count() == 0
