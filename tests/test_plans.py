"""The physical plans keep the shapes the design relies on at scale."""

from benefitscope import jobs
from benefitscope.operators.latest import current_applicants
from benefitscope.sources import read_extract


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_line_pick_is_pre_aggregated_before_its_shuffle(spark, small):
    plan = plan_of(current_applicants(read_extract(spark, small)).select("beneficiary_id", "application_status"))
    # A partial top-1 per key runs before the exchange on beneficiary_id, then the final one.
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert plan.count("Exchange hashpartitioning(beneficiary_id") == 1


def test_scan_is_pruned_and_filtered(spark, small):
    plan = plan_of(jobs.headline_kpis(spark, small))
    assert "PushedFilters: [IsNotNull(beneficiary_id)]" in plan
    read_schema = plan.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
    # Only the columns the report needs (plus the ordering columns) are read.
    assert "taluka_ward_anganwadi" not in read_schema and "bank_account_masked" not in read_schema


def test_district_joins_are_broadcast_after_aggregation(spark, small):
    plan = plan_of(jobs.district_kpis(spark, small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rollup_is_one_scan(spark, small):
    plan = plan_of(jobs.ekyc_rollup(spark, small))
    assert "Expand" in plan and plan.count("Scan parquet") == 1
