"""Controls over the source tables: references that lead nowhere and payments that revenue does not count."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions import from_cents, round_half_away, to_cents
from mercata.operators.cleaning import dedupe_exact, distinct_with_copies


class Reference(NamedTuple):
    """``column`` of ``table`` names rows of ``target`` by its ``key``."""

    table: str
    column: str
    target: str
    key: str


REFERENCES = [
    Reference("shop_orders", "customer_id", "shop_customers", "customer_id"),
    Reference("order_items", "order_id", "shop_orders", "order_id"),
    Reference("order_payments", "order_id", "shop_orders", "order_id"),
    Reference("order_reviews", "order_id", "shop_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("order_items", "seller_id", "sellers", "seller_id"),
    Reference("products", "product_category_name", "category_names", "product_category_name"),
    Reference("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Reference("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def broken_references(read: Callable[[str], DataFrame], references: list[Reference]) -> DataFrame:
    """One row per reference: rows with a value, rows whose value its target lacks, and such values.

    Exact repeated rows count once, nulls refer to nothing, and values compare
    exactly. Rows are counted per value before the join, so a value that a
    large part of a table holds is one row there. ``read`` gives a table by name.
    """
    spark = read(references[0].table).sparkSession
    used, known = None, None
    for table in dict.fromkeys(r.table for r in references):
        values = F.explode(F.array(*[
            F.struct(F.lit(r.column).alias("column_name"), F.lit(f"{r.target}.{r.key}").alias("target"),
                     F.col(r.column).cast("string").alias("value")) for r in references if r.table == table]))
        part = (dedupe_exact(read(table)).select(F.lit(table).alias("table_name"), values.alias("v"))
                .select("table_name", "v.*").where("value IS NOT NULL")
                .groupBy("table_name", "column_name", "target", "value").agg(F.count(F.lit(1)).alias("rows")))
        used = part if used is None else used.unionByName(part)
    for target, key in dict.fromkeys((r.target, r.key) for r in references):
        part = read(target).select(F.lit(f"{target}.{key}").alias("target"), F.col(key).cast("string").alias("value")).distinct()
        known = part if known is None else known.unionByName(part)
    missing = F.col("found").isNull()
    counted = (used.join(known.withColumn("found", F.lit(True)), ["target", "value"], "left")
               .groupBy("table_name", "column_name")
               .agg(F.sum("rows").alias("evaluated"), F.sum(F.when(missing, F.col("rows"))).alias("unexpected"),
                    F.count_if(missing).alias("missing_values")))
    listed = spark.createDataFrame([(r.table, r.column) for r in references], "table_name string, column_name string")
    return (listed.join(counted, ["table_name", "column_name"], "left").na.fill(0)
            .select("table_name", "column_name", (F.col("unexpected") == 0).alias("passed"),
                    "evaluated", "unexpected", "missing_values"))


# Why a payment row does or does not count, in order of precedence.
PAYMENT_REASONS = ["repeat", "no_order_id", "invalid_value", "unknown_order", "not_delivered", "no_purchase_time", "counted"]


def revenue_reconciliation(payments: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Every payment row under the first reason that fits, with its amount and what it adds to monthly revenue.

    ``payments`` still has its repeated rows. Payments are summed per order
    before they meet the orders. An order with two delivered rows counts its
    payments twice, as the monthly mart does.
    """
    value = F.col("payment_value").cast("double")
    valid = value.isNotNull() & ~F.isnan(value) & (value > 0)
    own = F.when(F.col("order_id").isNull(), "no_order_id").when(~valid, "invalid_value")
    cents = F.when(value.isNull() | F.isnan(value), F.lit(0)).otherwise(to_cents(round_half_away(value, 2))).cast("long")
    rows = F.explode(F.array(F.struct(own.alias("reason"), F.lit(1).cast("long").alias("payments")),
                             F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("payments"))))
    sums = (distinct_with_copies(payments, "copies").select("order_id", cents.alias("cents"), rows.alias("part"))
            .groupBy(F.when(F.col("part.reason").isNull(), F.col("order_id")).alias("order_id"), F.col("part.reason").alias("own"))
            .agg(F.sum("part.payments").alias("payments"), F.sum(F.col("part.payments") * F.col("cents")).alias("cents")))
    delivered = F.col("order_status") == "delivered"
    orders = staged_orders.groupBy("order_id").agg(
        F.count_if(delivered).alias("delivered"), F.count_if(delivered & F.col("purchased_at").isNotNull()).alias("dated"))
    reason = F.coalesce("own", F.when(F.col("delivered").isNull(), "unknown_order").when(F.col("delivered") == 0, "not_delivered")
                        .when(F.col("dated") == 0, "no_purchase_time").otherwise("counted"))
    totals = (sums.join(orders, "order_id", "left").withColumn("reason", reason).groupBy("reason")
              .agg(F.sum("payments").alias("payments"), F.sum("cents").alias("cents"),
                   F.sum(F.when(F.col("reason") == "counted", F.col("cents") * F.col("dated"))).alias("revenue")))
    listed = payments.sparkSession.createDataFrame([(name,) for name in PAYMENT_REASONS], "reason string")
    return (listed.join(totals, "reason", "left").na.fill(0)
            .select("reason", "payments", from_cents("cents").alias("amount"), from_cents("revenue").alias("revenue")))
