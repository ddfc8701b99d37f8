"""Each job against an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest
from compare import diff_rows
from duck import run_sql

from mercata.plans import (
    commerce,
    commerce_sql,
    lineage_reports,
    lineage_sql,
    quality_checks,
    quality_sql,
)

CASES = [
    (commerce.stage_orders, commerce_sql.STAGED_ORDERS_SQL),
    (commerce.stage_customers, commerce_sql.STAGED_CUSTOMERS_SQL),
    (commerce.stage_items, commerce_sql.STAGED_ITEMS_SQL),
    (commerce.stage_payments, commerce_sql.STAGED_PAYMENTS_SQL),
    (commerce.item_rollup, commerce_sql.ITEMS_BY_ORDER_SQL),
    (commerce.payment_rollup, commerce_sql.PAYMENTS_BY_ORDER_SQL),
    (commerce.monthly_kpis, commerce_sql.MONTHLY_KPIS_SQL),
    (commerce.monthly_kpis_by_state, commerce_sql.MONTHLY_KPIS_BY_STATE_SQL),
    (commerce.kpi_period, commerce_sql.REVENUE_PERIOD_SQL),
    (commerce.kpi_stats, commerce_sql.REVENUE_STATS_SQL),
    (commerce.kpi_trend, commerce_sql.ON_TIME_TREND_SQL),
    (commerce.kpi_trend_by_state, commerce_sql.ORDERS_TREND_BY_STATE_SQL),
    (commerce.kpi_long, commerce_sql.KPI_LONG_SQL),
    (commerce.seasonality, commerce_sql.SEASONALITY_SQL),
    (commerce.distribution_base, commerce_sql.DISTRIBUTION_BASE_SQL),
    (commerce.tail_trim, commerce_sql.TAIL_TRIM_SQL),
    (commerce.value_histogram, commerce_sql.VALUE_HISTOGRAM_SQL),
    (commerce.delivery_histogram, commerce_sql.DELIVERY_HISTOGRAM_SQL),
    (commerce.payment_box, commerce_sql.PAYMENT_BOX_SQL),
    (commerce.on_time_by_state, commerce_sql.ON_TIME_BY_STATE_SQL),
    (commerce.on_time_by_state_month, commerce_sql.ON_TIME_BY_STATE_MONTH_SQL),
    (commerce.seller_kpis, commerce_sql.SELLER_KPIS_SQL),
    (commerce.category_monthly_sales, commerce_sql.CATEGORY_MONTHLY_SALES_SQL),
    (commerce.repeat_customers, commerce_sql.REPEAT_CUSTOMERS_SQL),
    (commerce.table_preview, commerce_sql.TABLE_PREVIEW_SQL),
    (commerce.dedupe_order_items, commerce_sql.DISTINCT_ORDER_ITEMS_SQL),
    (commerce.coerce_order_times, commerce_sql.COERCED_ORDER_TIMES_SQL),
    (commerce.one_product_per_id, commerce_sql.ONE_PRODUCT_PER_ID_SQL),
    (commerce.review_scores_by_delivery, commerce_sql.REVIEW_SCORES_BY_DELIVERY_SQL),
    (commerce.customer_cohorts, commerce_sql.CUSTOMER_COHORTS_SQL),
    (commerce.seller_delivery_performance, commerce_sql.SELLER_STATE_DELIVERY_SQL),
    (commerce.geolocation_points, commerce_sql.ZIP_POINTS_SQL),
    (commerce.shipping_routes, commerce_sql.SHIPPING_ROUTES_SQL),
    (commerce.order_backlog, commerce_sql.ORDER_BACKLOG_SQL),
    (commerce.revenue_reconciliation, commerce_sql.REVENUE_RECONCILIATION_SQL),
    (commerce.anonymous_orders, commerce_sql.ANONYMOUS_ORDERS_SQL),
    (quality_checks.broken_references, quality_sql.BROKEN_REFERENCES_SQL),
    (quality_checks.rule_not_null, quality_sql.NOT_NULL_ORDERS_SQL),
    (quality_checks.rule_unique, quality_sql.UNIQUE_KEYS_SQL),
    (quality_checks.rule_in_set, quality_sql.ALLOWED_VALUES_SQL),
    (quality_checks.rule_between, quality_sql.BOUNDED_VALUES_SQL),
    (lineage_reports.lineage_edges, lineage_sql.EDGE_COUNTS_SQL),
    (lineage_reports.lineage_nodes, lineage_sql.DATASET_NODES_SQL),
    (lineage_reports.lineage_audit, lineage_sql.EVENT_AUDIT_SQL),
    (lineage_reports.lineage_layout, lineage_sql.LAYER_LAYOUT_SQL),
    (lineage_reports.lineage_jobs, lineage_sql.NEWEST_JOB_LISTS_SQL),
    (lineage_reports.lineage_summary, lineage_sql.LINEAGE_SUMMARY_SQL),
    (lineage_reports.lineage_metrics, lineage_sql.RUN_METRICS_SQL),
    (lineage_reports.job_run_durations, lineage_sql.RUN_DURATIONS_SQL),
    (lineage_reports.recent_events, lineage_sql.NEWEST_FIRST_EVENTS_SQL),
    (lineage_reports.lineage_job_datasets, lineage_sql.JOB_DATASETS_SQL),
    (lineage_reports.lineage_reachability, lineage_sql.DOWNSTREAM_HOPS_SQL),
    (lineage_reports.dataset_freshness, lineage_sql.STALE_DATASETS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, want = run_sql(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
