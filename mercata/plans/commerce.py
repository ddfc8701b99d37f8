"""Commerce jobs over a folder of source tables.

Each function takes a session and the folder that holds the marketplace
exports (``shop_orders.parquet``, ``order_items.parquet`` ...) and returns a
lazy ``DataFrame``. The staging steps apply the raw-layer clean-up first
(exact repeats removed), exactly as the layered refresh does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators import analytics as A
from mercata.operators import geography as G
from mercata.operators import controls
from mercata.operators import models as M
from mercata.operators.backlog import order_backlog as backlog_by_day
from mercata.operators.cleaning import coerce_timestamps, dedupe_exact, one_row_per_key
from mercata.operators.lateness import late_delivery_risk as risk_of_lateness
from mercata.operators.release import anonymous_orders as released_orders
from mercata.sources.tables import read_table


@dataclass
class Staged:
    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw layer of a source table: exact repeats removed, times coerced."""
    return coerce_timestamps(dedupe_exact(read_table(spark, folder, name)))


def staged(spark: SparkSession, folder: str) -> Staged:
    """The four staged tables built from the folder's raw layer."""
    return Staged(
        orders=M.stage_orders(raw(spark, folder, "shop_orders")),
        customers=M.stage_customers(read_table(spark, folder, "shop_customers")),
        items=M.stage_items(raw(spark, folder, "order_items")),
        payments=M.stage_payments(raw(spark, folder, "order_payments")),
    )


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact over the folder's tables."""
    s = staged(spark, folder)
    return M.fact_orders(s.orders, s.customers, s.items, s.payments)


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly KPI mart over the folder's tables (unordered)."""
    return M.monthly_kpis(build_fact(spark, folder))


# ---------------------------------------------------------------- staging and models


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders: an id, four safe-cast lifecycle times, days to delivery."""
    return staged(spark, folder).orders


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers: normalised city and state, one repeatable row per id."""
    return staged(spark, folder).customers


def stage_items(spark: SparkSession, folder: str) -> DataFrame:
    """Staged items: invalid price or freight nulled, line total added."""
    return staged(spark, folder).items


def stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments: positive values rounded to cents."""
    return staged(spark, folder).payments


def item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: item, product and seller counts and money sums."""
    return M.item_rollup(staged(spark, folder).items)


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: paid total, payment count, top instalments, main type."""
    return M.payment_rollup(staged(spark, folder).payments)


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 21-column order fact, one row per staged order."""
    return build_fact(spark, folder)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column monthly KPI mart, in month order."""
    return build_mart(spark, folder).orderBy("month")


def monthly_kpis_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI mart per customer state and month."""
    return M.monthly_kpis(build_fact(spark, folder), by=["customer_state"])


# ---------------------------------------------------------------- clean-up jobs


def dedupe_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order items with exact repeated rows removed."""
    return dedupe_exact(read_table(spark, folder, "order_items"))


def coerce_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with their time columns as timestamps (junk text as null)."""
    return coerce_timestamps(read_table(spark, folder, "shop_orders"))


def one_product_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """One repeatable product row per product id."""
    return one_row_per_key(read_table(spark, folder, "products"), "product_id")


# ---------------------------------------------------------------- KPI analytics

PERIOD = ("2022-03", "2023-06", "revenue")
TREND_PERIOD = ("2021-01", "2023-12", "on_time_pct")
EXPORT_PERIOD = ("2022-01", "2022-12")


def kpi_period(spark: SparkSession, folder: str, from_label: str = PERIOD[0], to_label: str = PERIOD[1],
               metric: str = PERIOD[2]) -> DataFrame:
    """One mart metric over an inclusive month-label range."""
    return A.kpi_period(build_mart(spark, folder), from_label, to_label, metric)


def kpi_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, sample deviation, min and max of the period's revenue."""
    return A.kpi_stats(kpi_period(spark, folder))


def kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of the monthly on-time rate over row positions."""
    series = kpi_period(spark, folder, *TREND_PERIOD)
    return A.linear_trend(series).select("month", "month_label", "position", "value", "trend").orderBy("month")


def kpi_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of monthly order counts per customer state."""
    by_state = (M.monthly_kpis(build_fact(spark, folder), by=["customer_state"])
                .where(F.col("customer_state").isNotNull())
                .select("customer_state", "month", F.col("order_count").cast("double").alias("value")))
    return (A.linear_trend(by_state, by=["customer_state"])
            .select("customer_state", "month", "position", "value", "trend"))


def kpi_long(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-type counts, orders and revenue per month in long form."""
    return A.kpi_long(build_mart(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders and revenue per calendar month across years."""
    return A.seasonality(build_mart(spark, folder))


def distribution_base(spark: SparkSession, folder: str) -> DataFrame:
    """Paid orders of any status with the six distribution columns."""
    return A.distribution_base(build_fact(spark, folder))


def tail_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Paid order values strictly below their 0.99 quantile."""
    return A.tail_trim(distribution_base(spark, folder).select("paid_total"))


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed order values in 50 equal-width bins."""
    return A.value_histogram(distribution_base(spark, folder))


def delivery_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery days of paid orders in 40 bins of 3 days."""
    return A.delivery_histogram(distribution_base(spark, folder))


def payment_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of trimmed order values per main payment type."""
    return A.payment_box(distribution_base(spark, folder))


def on_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customer states ranked by the on-time rate of paid orders."""
    return A.on_time_by_state(distribution_base(spark, folder))


def on_time_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate per customer state and purchase month."""
    return A.on_time_by_state_month(build_fact(spark, folder))


def seller_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders, products, sales and freight per seller."""
    return A.seller_kpis(staged(spark, folder).items)


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales per product category (English where translated) and month."""
    s = staged(spark, folder)
    return A.category_monthly_sales(s.items, s.orders, read_table(spark, folder, "products"),
                                    read_table(spark, folder, "category_names"))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buying accounts, persons and returning persons per month."""
    s = staged(spark, folder)
    fact = M.fact_orders(s.orders, s.customers, s.items, s.payments)
    return A.repeat_customers(fact, s.customers)


def monthly_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of distinct customers and orders per month."""
    return A.monthly_customers_approx(build_fact(spark, folder))


def order_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quantiles of paid order values."""
    return A.order_value_quantiles_approx(distribution_base(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable five-row preview of the order fact."""
    return A.table_preview(build_fact(spark, folder))


def review_scores_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Review scores by the delivery outcome of the reviewed order."""
    return A.review_scores_by_delivery(read_table(spark, folder, "order_reviews"), build_fact(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Persons by month of first purchase and their return in later months."""
    s = staged(spark, folder)
    return A.customer_cohorts(M.fact_orders(s.orders, s.customers, s.items, s.payments), s.customers)


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """On-time rate and mean delivery days per seller state."""
    s = staged(spark, folder)
    return A.seller_delivery_performance(s.items, s.orders, read_table(spark, folder, "sellers"))


def geolocation_points(spark: SparkSession, folder: str) -> DataFrame:
    """One representative point per zip prefix."""
    return G.geolocation_points(read_table(spark, folder, "geolocation"))


def shipping_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Items, distance and freight between seller and customer states."""
    s = staged(spark, folder)
    customers = M.stage_customers(read_table(spark, folder, "shop_customers"), also=("customer_zip_code_prefix",))
    return G.shipping_routes(s.items, s.orders, customers, read_table(spark, folder, "sellers"),
                             geolocation_points(spark, folder))


def late_delivery_risk(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2023, 7, 1)) -> DataFrame:
    """How likely each order bought since ``cutoff`` is to arrive late, learned from deliveries before it."""
    s = staged(spark, folder)
    sellers = read_table(spark, folder, "sellers").select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state"))
    return risk_of_lateness(s.orders, s.customers, s.items, sellers, cutoff)


def order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Orders waiting for approval, dispatch and delivery at the end of each day."""
    return backlog_by_day(raw(spark, folder, "shop_orders"))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows, their amount and their part of monthly revenue by the reason that they count or not."""
    return controls.revenue_reconciliation(read_table(spark, folder, "order_payments"), stage_orders(spark, folder))


def anonymous_orders(spark: SparkSession, folder: str, persons: int = 10) -> DataFrame:
    """Orders for outside analysts, with month and place only where at least ``persons`` persons share them."""
    s = staged(spark, folder)
    return released_orders(M.fact_orders(s.orders, s.customers, s.items, s.payments), s.customers, persons)
