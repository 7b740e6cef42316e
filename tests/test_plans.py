"""Plan shapes that the design relies on at scale, read from the physical plans."""

from __future__ import annotations

from tillroll.plans import reports, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unused_staging_window_is_pruned_and_columns_are_too(spark, small_dir):
    plan = plan_of(warehouse.net_revenue(spark, small_dir))
    assert "Window" not in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and all("description" not in line and "country" not in line for line in scan)


def test_null_check_is_pushed_to_the_scan(spark, small_dir):
    assert "PushedFilters: [IsNull(customer_id)]" in plan_of(warehouse.check_not_null(spark, small_dir))


def test_fact_is_aggregated_per_customer_before_the_dimension_join(spark, small_dir):
    plan = plan_of(reports.revenue_by_country(spark, small_dir))
    joins = [i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0]
    assert joins and "partial_sum" in plan[min(joins):]


def test_dimensions_combine_on_the_map_side(spark, small_dir):
    plan = plan_of(warehouse.dim_customers(spark, small_dir))
    assert "partial_max" in plan and "partial_min" in plan
    assert "Window" not in plan
