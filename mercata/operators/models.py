"""Commerce models: staging, child rollups, the order fact and the KPI marts.

Staging cleans one raw table each. The order fact joins the staged orders to
per-order rollups of items and payments, which are aggregated *before* the
join so nothing fans out, and then to staged customers. Money is summed as
whole cents (exact) and averages are rounded from exact integer ratios.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions import (
    coerce_to_timestamp,
    exact_mean,
    fold_lower,
    fold_upper,
    from_cents,
    month_label,
    month_start,
    nulls_last_key,
    round_half_away,
    to_cents,
    trim_space,
)

# ---------------------------------------------------------------- staging


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with an id, four safe-cast lifecycle times and delivery days.

    ``raw_orders`` is the raw layer (exact repeats already removed). Ids and
    status are copied unchanged; repeated ids with other content stay.
    """
    o = raw_orders.where(F.col("order_id").isNotNull())
    staged = o.select(
        "order_id", "customer_id", "order_status",
        coerce_to_timestamp(o, "order_purchase_timestamp").alias("purchased_at"),
        coerce_to_timestamp(o, "order_approved_at").alias("approved_at"),
        coerce_to_timestamp(o, "order_delivered_customer_date").alias("delivered_at"),
        coerce_to_timestamp(o, "order_estimated_delivery_date").alias("estimated_at"),
    )
    return staged.withColumn(
        "delivery_days",
        F.datediff(F.col("delivered_at").cast("date"), F.col("purchased_at").cast("date")).cast("long"))


def stage_customers(customers: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer id with trimmed, case-normalised city and state.

    The survivor of a repeated id is the smallest (unique id, city, state)
    after normalisation, nulls last; picked by a partial aggregate. Columns
    named in ``also`` are carried along, the smallest value of equal survivors.
    """
    norm = (customers.where(F.col("customer_id").isNotNull())
            .select("customer_id", "customer_unique_id",
                    fold_lower(trim_space("customer_city")).alias("customer_city"),
                    fold_upper(trim_space("customer_state")).alias("customer_state"), *also))
    rest = ["customer_unique_id", "customer_city", "customer_state", *also]
    picked = norm.groupBy("customer_id").agg(F.min(nulls_last_key(*rest)).alias("k"))
    return picked.select("customer_id", *[F.col("k")[f"v{i}"].alias(c) for i, c in enumerate(rest)])


def _valid(c: Column, positive: bool) -> Column:
    ok = (c > 0) if positive else (c >= 0)
    return F.when(~F.isnan(c) & ok, c)


def stage_items(raw_items: DataFrame) -> DataFrame:
    """Items with order and product; invalid price or freight become null."""
    i = raw_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    price = _valid(F.col("price").cast("double"), positive=True)
    freight = _valid(F.col("freight_value").cast("double"), positive=False)
    staged = i.select("order_id", F.col("order_item_id").cast("long").alias("order_item_id"),
                      "product_id", "seller_id", price.alias("price"), freight.alias("freight"))
    return staged.withColumn("line_total", round_half_away(F.col("price") + F.col("freight"), 2))


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with an order and a positive value, rounded to cents."""
    v = F.col("payment_value").cast("double")
    p = raw_payments.where(F.col("order_id").isNotNull() & (v > 0) & ~F.isnan(v))
    return p.select("order_id", F.col("payment_sequential").cast("long").alias("payment_sequential"),
                    "payment_type",
                    F.col("payment_installments").cast("long").alias("installments"),
                    round_half_away(v, 2).alias("payment_value"))


# ---------------------------------------------------------------- rollups


def item_rollup(staged_items: DataFrame) -> DataFrame:
    """One row per order: item, product and seller counts, exact money sums.

    An order has few items, so its products and sellers are counted as small
    sets, which needs one shuffle and no copies of the rows.
    """
    return staged_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("product_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("seller_count"),
        from_cents(F.coalesce(F.sum(to_cents("price")), F.lit(0))).alias("subtotal"),
        from_cents(F.coalesce(F.sum(to_cents("freight")), F.lit(0))).alias("freight_total"),
        from_cents(F.coalesce(F.sum(to_cents("line_total")), F.lit(0))).alias("items_total"),
    )


def payment_rollup(staged_payments: DataFrame) -> DataFrame:
    """One row per order: paid total, payment count, top instalments, main type.

    The main type is that of the largest single payment, ties to the lowest
    sequence number and then the smaller type text.
    """
    main = F.min(nulls_last_key(-F.col("payment_value"), "payment_sequential", "payment_type"))
    return (staged_payments.groupBy("order_id")
            .agg(from_cents(F.sum(to_cents("payment_value"))).alias("paid_total"),
                 F.count(F.lit(1)).alias("payment_count"),
                 F.max("installments").alias("max_installments"),
                 main.alias("k"))
            .select("order_id", "paid_total", "payment_count", "max_installments",
                    F.col("k")["v2"].alias("payment_type")))


# ---------------------------------------------------------------- fact

FACT_COLUMNS = [
    "order_id", "customer_id", "customer_city", "customer_state", "order_status", "purchased_at",
    "approved_at", "delivered_at", "estimated_at", "delivery_days", "on_time", "item_count",
    "product_count", "seller_count", "subtotal", "freight_total", "paid_total", "payment_count",
    "max_installments", "payment_type", "processed_at",
]


def fact_orders(staged_orders: DataFrame, staged_customers: DataFrame, staged_items: DataFrame,
                staged_payments: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """The 21-column order fact, one row per staged order.

    Staged orders meet staged customers first (on ``customer_id``), then the
    two per-order rollups, which come out of their aggregation
    hash-partitioned on ``order_id`` so both order joins share one shuffle of
    the orders side. No side is forced to a broadcast: AQE picks one at run
    time from measured sizes and splits skewed partitions.
    """
    return fact_from_rollups(staged_orders, staged_customers, item_rollup(staged_items),
                             payment_rollup(staged_payments), processed_at)


def fact_from_rollups(staged_orders: DataFrame, staged_customers: DataFrame, items: DataFrame,
                      payments: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """The order fact from staged orders and customers and per-order rollups."""
    items = items.select("order_id", "item_count", "product_count", "seller_count", "subtotal", "freight_total")
    pays = payments.select("order_id", "paid_total", "payment_count", "max_installments", "payment_type")
    stamp = F.lit(processed_at).cast("timestamp") if processed_at else F.current_timestamp()
    # Customers first: the staged orders are still narrow when they are
    # shuffled by customer_id; the wider rows are then shuffled once by
    # order_id, where both rollups already sit hash-partitioned.
    joined = (staged_orders
              .join(staged_customers.select("customer_id", "customer_city", "customer_state"),
                    "customer_id", "left")
              .join(items, "order_id", "left")
              .join(pays, "order_id", "left"))
    zero_long, zero_money = F.lit(0).cast("long"), F.lit(0.0)
    return joined.select(
        "order_id", "customer_id", "customer_city", "customer_state", "order_status",
        "purchased_at", "approved_at", "delivered_at", "estimated_at", "delivery_days",
        (F.col("delivered_at") <= F.col("estimated_at")).alias("on_time"),
        F.coalesce("item_count", zero_long).alias("item_count"),
        F.coalesce("product_count", zero_long).alias("product_count"),
        F.coalesce("seller_count", zero_long).alias("seller_count"),
        F.coalesce("subtotal", zero_money).alias("subtotal"),
        F.coalesce("freight_total", zero_money).alias("freight_total"),
        F.coalesce("paid_total", zero_money).alias("paid_total"),
        "payment_count", "max_installments", "payment_type",
        stamp.alias("processed_at"),
    )


# ---------------------------------------------------------------- marts

KPI_COLUMNS = [
    "month", "month_label", "order_count", "customer_count", "revenue", "avg_ticket",
    "freight_total", "item_count", "avg_items", "on_time_pct", "avg_delivery_days",
    "card_orders", "boleto_orders",
]

KPI_METRICS = ["order_count", "revenue", "avg_ticket", "on_time_pct", "avg_delivery_days",
               "customer_count", "item_count"]


def kpi_base(fact: DataFrame) -> DataFrame:
    """Delivered orders with a purchase time, with their purchase month."""
    return (fact.where((F.col("order_status") == "delivered") & F.col("purchased_at").isNotNull())
            .withColumn("month", month_start("purchased_at")))


def monthly_kpis(fact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The 13-column monthly KPI mart, optionally split by extra keys ``by``.

    The two distinct counts share one ``Expand``; everything else is a plain
    sum or count, so each month is pre-aggregated map-side.
    """
    keys = list(by or [])
    rows = F.count(F.lit(1))
    paid_cents = F.sum(to_cents("paid_total"))
    items = F.sum("item_count")
    known = F.count("on_time")
    days_n = F.count("delivery_days")
    agg = kpi_base(fact).groupBy(*keys, "month").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        from_cents(paid_cents).alias("revenue"),
        (exact_mean(paid_cents, rows, 0) / 100.0).alias("avg_ticket"),
        from_cents(F.sum(to_cents("freight_total"))).alias("freight_total"),
        items.cast("long").alias("item_count"),
        exact_mean(items, rows, 2).alias("avg_items"),
        exact_mean(F.count_if(F.col("on_time")) * 100, known, 2).alias("on_time_pct"),
        exact_mean(F.sum("delivery_days"), days_n, 1).alias("avg_delivery_days"),
        F.count_if(F.col("payment_type") == "credit_card").alias("card_orders"),
        F.count_if(F.col("payment_type") == "boleto").alias("boleto_orders"),
    )
    return agg.select(*keys, "month", month_label("month").alias("month_label"), *KPI_COLUMNS[2:])


def kpi_table(stored: DataFrame) -> DataFrame:
    """A stored KPI mart in month order, with ``month_label`` added when absent."""
    if "month_label" not in stored.columns:
        stored = stored.withColumn("month_label", month_label("month"))
    cols = [c for c in KPI_COLUMNS if c in stored.columns]
    cols += [c for c in stored.columns if c not in cols]
    return stored.select(*cols).orderBy("month")
