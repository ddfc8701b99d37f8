"""Rule checks on the source tables as given, and the validation step reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import controls
from mercata.operators import quality as Q
from mercata.operators.quality import ORDER_STATUS_SET, PAYMENT_TYPE_SET, Rule
from mercata.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_not_null(spark: SparkSession, folder: str, mostly: float = 0.90) -> DataFrame:
    """Null share of every column of the raw orders against one tolerance."""
    orders = read_table(spark, folder, "shop_orders")
    return (Q.evaluate_rules(orders, Q.not_null_rules(orders, "shop_orders", mostly))
            .select("column_name", "evaluated", "unexpected", "passed"))


def _evaluate_each(spark: SparkSession, folder: str, checks: list[Rule]) -> DataFrame:
    """Each rule on its own table, one result row per rule."""
    parts = [Q.evaluate_rules(read_table(spark, folder, r.table), [r]) for r in checks]
    return _union(parts).select("table_name", "column_name", "evaluated", "unexpected", "passed")


def rule_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns whose repeated values make every row of the value unexpected."""
    return _evaluate_each(spark, folder, [
        Rule("shop_orders", "order_id", "unique"),
        Rule("products", "product_id", "unique"),
        Rule("order_reviews", "review_id", "unique"),
    ])


def rule_in_set(spark: SparkSession, folder: str) -> DataFrame:
    """Status and payment type against their allowed values, exact match."""
    return _evaluate_each(spark, folder, [
        Rule("shop_orders", "order_status", "in_set", values=ORDER_STATUS_SET),
        Rule("order_payments", "payment_type", "in_set", values=PAYMENT_TYPE_SET),
    ])


def rule_between(spark: SparkSession, folder: str) -> DataFrame:
    """Payment values and product weights against inclusive bounds with a tolerance."""
    return _evaluate_each(spark, folder, [
        Rule("order_payments", "payment_value", "between", 0.99, low=0.01, high=100000),
        Rule("products", "product_weight_g", "between", 0.95, low=1, high=100000),
    ])


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the source tables that name rows which other tables lack."""
    return controls.broken_references(lambda name: read_table(spark, folder, name), controls.REFERENCES)
