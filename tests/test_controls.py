"""Backlog, payment reconciliation, references and anonymous release on empty tables and small cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercata.operators import models as M
from mercata.operators.backlog import order_backlog
from mercata.operators.controls import PAYMENT_REASONS, REFERENCES, broken_references, revenue_reconciliation
from mercata.plans import commerce
from mercata.sources.tables import read_table


def test_empty_tables(spark, odd):
    def none(name):
        return read_table(spark, odd, name).limit(0)

    orders = M.stage_orders(none("shop_orders"))
    assert order_backlog(none("shop_orders")).count() == 0
    assert {tuple(row) for row in revenue_reconciliation(none("order_payments"), orders).collect()} == {
        (reason, 0, 0.0, 0.0) for reason in PAYMENT_REASONS}
    rows = broken_references(none, REFERENCES).collect()
    assert len(rows) == len(REFERENCES) and all(row.passed and row.evaluated == 0 for row in rows)


def test_backlog_of_one_order_through_all_states(spark):
    columns = ["order_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date"]
    rows = [("a", "delivered", "2023-01-01 10:00:00", "2023-01-02 10:00:00", "2023-01-04 10:00:00", "2023-01-05 10:00:00"),
            ("b", "shipped", "2023-01-06 10:00:00", None, "2023-01-06 11:00:00", None),
            ("c", "canceled", "2023-02-06 10:00:00", None, None, None)]
    found = order_backlog(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))).orderBy("day").collect()
    assert [tuple(row) for row in found] == [
        (dt.date(2023, 1, day), *counts) for day, counts in enumerate(
            [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 1)], start=1)]


def test_reconciled_revenue_is_that_of_the_mart(spark, sf001):
    rows = commerce.revenue_reconciliation(spark, sf001).collect()
    months = commerce.monthly_kpis(spark, sf001).agg(F.sum(F.round(F.col("revenue") * 100).cast("long"))).first()[0]
    assert round(sum(row.revenue for row in rows) * 100) == months
    assert sum(row.payments for row in rows) == read_table(spark, sf001, "order_payments").count()
