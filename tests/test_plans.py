"""Physical plans: built-in expressions only, and no all-pairs joins."""

from __future__ import annotations

import pytest

from mercata.plans import commerce, lineage_reports, quality_checks

JOBS = [
    commerce.stage_orders, commerce.stage_customers, commerce.stage_items, commerce.stage_payments,
    commerce.item_rollup, commerce.payment_rollup, commerce.fact_orders, commerce.monthly_kpis,
    commerce.monthly_kpis_by_state, commerce.dedupe_order_items, commerce.coerce_order_times,
    commerce.one_product_per_id, commerce.kpi_period, commerce.kpi_stats, commerce.kpi_trend,
    commerce.kpi_trend_by_state, commerce.kpi_long, commerce.seasonality, commerce.distribution_base,
    commerce.tail_trim, commerce.value_histogram, commerce.delivery_histogram, commerce.payment_box,
    commerce.on_time_by_state, commerce.on_time_by_state_month, commerce.seller_kpis,
    commerce.category_monthly_sales, commerce.repeat_customers, commerce.monthly_customers_approx,
    commerce.order_value_quantiles_approx, commerce.table_preview, commerce.review_scores_by_delivery,
    quality_checks.rule_not_null, quality_checks.rule_unique, quality_checks.rule_in_set,
    quality_checks.rule_between,
    lineage_reports.lineage_edges, lineage_reports.lineage_nodes, lineage_reports.lineage_layout,
    lineage_reports.lineage_jobs, lineage_reports.lineage_audit, lineage_reports.lineage_summary,
    lineage_reports.lineage_metrics, lineage_reports.job_run_durations, lineage_reports.recent_events,
    lineage_reports.lineage_job_datasets,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_and_no_all_pairs_join(spark, tiny, job):
    df = job(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, found


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = commerce.monthly_kpis(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan
    audit = lineage_reports.lineage_audit(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(eventType,COMPLETE)" in audit
    assert "producer" not in audit.split("ReadSchema:")[1].split("\n")[0]
