"""Late delivery risk: how well it orders later outcomes, and that it cannot see them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mercata.plans import commerce
from mercata.sources.tables import read_table

CUTOFF = dt.datetime(2023, 7, 1)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    staged = commerce.staged(spark, sf001)
    return staged.orders, staged.customers, staged.items, read_table(spark, sf001, "sellers")


def test_late_orders_have_the_higher_risk(spark, sf001, tables):
    rows = commerce.late_delivery_risk(spark, sf001).collect()
    expected = (tables[0].groupBy("order_id").agg(F.min("purchased_at").alias("first"))
                .where(F.col("first") >= F.lit("2023-07-01").cast("timestamp_ntz")))
    assert sorted(r["order_id"] for r in rows) == sorted(r["order_id"] for r in expected.collect())
    assert all(0 <= r["risk"] <= 1 for r in rows)
    late = [r["risk"] for r in rows if r["late"]]
    punctual = [r["risk"] for r in rows if r["late"] is False]
    higher = sum((a > b) + (a == b) / 2 for a in late for b in punctual) / len(late) / len(punctual)
    assert len(late) >= 50 and higher > 0.78
    assert abs(sum(late + punctual) / len(late + punctual) - len(late) / len(late + punctual)) < 0.04
