"""Analytics over the order fact and the monthly KPI mart.

Every function returns a small result ``DataFrame``; the heavy work (scans,
joins, partial aggregates) stays distributed. Windows without a partition key
are used only on series already reduced to one row per month or per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions import (
    exact_mean,
    fold_upper,
    from_cents,
    month_name_pt,
    month_start,
    round_half_even,
    to_cents,
    trim_space,
)
from mercata.operators.cleaning import dedupe_exact, one_row_per_key
from mercata.operators.models import KPI_METRICS, kpi_base
from mercata.operators.quantiles import exact_quantiles
from mercata.session import pinned

# ---------------------------------------------------------------- KPI series


def kpi_period(mart: DataFrame, from_label: str, to_label: str, metric: str) -> DataFrame:
    """One metric of the mart over an inclusive month-label range, by month."""
    if metric not in KPI_METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {KPI_METRICS}")
    return (mart.where(F.col("month_label").between(from_label, to_label))
            .select("month", "month_label", F.col(metric).cast("double").alias("value"))
            .orderBy("month"))


def kpi_stats(series: DataFrame, value: str = "value") -> DataFrame:
    """Count, mean, median, sample deviation, min and max of non-null values."""
    v = F.col(value)
    return series.agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.median(v).cast("double").alias("median"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).cast("double").alias("min_value"),
        F.max(v).cast("double").alias("max_value"),
    )


def linear_trend(series: DataFrame, by: list[str] | None = None, order: str = "month",
                 value: str = "value", min_points: int = 3) -> DataFrame:
    """Least-squares line of ``value`` (null as 0) on the 0-based row position.

    Adds ``position``, the zero-filled ``value`` and ``trend``; ``trend`` is null
    for groups with fewer than ``min_points`` rows. The series is one row per
    month (per group), so the windows stay small.
    """
    keys = list(by or [])
    ordered = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    s = (series.withColumn("position", (F.row_number().over(ordered) - 1).cast("long"))
         .withColumn(value, F.coalesce(F.col(value).cast("double"), F.lit(0.0))))
    x, y = F.col("position").cast("double"), F.col(value)
    slope = F.regr_slope(y, x).over(whole)
    intercept = F.regr_intercept(y, x).over(whole)
    enough = F.count(F.lit(1)).over(whole) >= min_points
    return s.withColumn("trend", F.when(enough, intercept + slope * x))


def kpi_long(mart: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Unpivot mart measures to (month_label, measure, value); nulls kept."""
    cols = measures or ["card_orders", "boleto_orders", "order_count", "revenue"]
    wide = mart.select("month_label", *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(["month_label"], cols, "measure", "value")


def seasonality(mart: DataFrame) -> DataFrame:
    """Mean orders and revenue per calendar month across the years present."""
    return (mart.groupBy(F.month("month").alias("month_number"))
            .agg(F.avg(F.col("order_count").cast("double")).alias("avg_orders"),
                 F.avg("revenue").alias("avg_revenue"))
            .select(F.col("month_number").cast("int").alias("month_number"),
                    month_name_pt("month_number").alias("month_name"), "avg_orders", "avg_revenue")
            .orderBy("month_number"))


# ---------------------------------------------------------------- distributions

DISTRIBUTION_COLUMNS = ["paid_total", "delivery_days", "item_count", "on_time", "payment_type",
                        "customer_state"]


def distribution_base(fact: DataFrame) -> DataFrame:
    """Paid orders of any status with the six columns the distributions use."""
    return fact.where(F.col("paid_total") > 0).select(*DISTRIBUTION_COLUMNS)


def quantile_cut(values: DataFrame, column: str, q: float) -> DataFrame:
    """One-row frame ``cut``: the exact ``q`` quantile, linear interpolation.

    Computed by :func:`exact_quantiles`, so no task holds all distinct values.
    """
    return exact_quantiles(values, column, [q]).select(F.col("value").alias("cut"))


def tail_trim(values: DataFrame, column: str = "paid_total", q: float = 0.99) -> DataFrame:
    """Rows whose ``column`` is strictly below its ``q`` quantile; nulls dropped.

    The cut is a scalar subquery, evaluated once and compared on every row.
    """
    present = pinned(values.where(F.col(column).isNotNull()))
    cut = quantile_cut(present, column, q).select("cut").scalar()
    return present.where(F.col(column) < cut)


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum of ``column``.

    Bin i covers [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    Bin numbers are estimated with ``floor`` and then checked against the very
    edges reported, so every value lands in the bin whose edges contain it.
    One bin holds everything when all values are equal; no values, no rows.
    The minimum and maximum are scalar subqueries, computed once.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    nb = F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins)).cast("long")
    w = (hi - lo) / bins

    def edge(i):
        return lo + i * w

    est = F.least(F.greatest(F.floor((F.col("v") - lo) / w) + 1, F.lit(1)), nb).cast("long")
    placed = v.withColumn("b0", F.when(nb == 1, F.lit(1).cast("long")).otherwise(est))
    b = F.col("b0")
    placed = placed.withColumn(
        "bin",
        F.when((b < nb) & (F.col("v") >= edge(b)), b + 1)
        .when((b > 1) & (F.col("v") < edge(b - 1)), b - 1)
        .otherwise(b))
    counts = placed.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spark = values.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").alias("bin")).where(lo.isNotNull() & (F.col("bin") <= nb))
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    F.when(nb == 1, lo).otherwise(edge(F.col("bin") - 1)).alias("lower"),
                    F.when(nb == 1, hi).otherwise(edge(F.col("bin"))).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def fixed_width_histogram(values: DataFrame, column: str, lo: int, width: int, bins: int) -> DataFrame:
    """Bins [lo + (i-1)width, lo + i width) for i = 1..bins; values outside are left out."""
    hi = lo + width * bins
    v = values.select(F.col(column).alias("v")).where(F.col("v").isNotNull() & (F.col("v") >= lo) & (F.col("v") < hi))
    counts = (v.groupBy(((F.col("v") - lo) / width).cast("long").alias("b"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select((F.col("b") + 1).alias("bin"), "count"))
    spark = values.sparkSession
    frame = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin", (F.lit(float(lo)) + (F.col("bin") - 1) * float(width)).alias("lower"),
                    (F.lit(float(lo)) + F.col("bin") * float(width)).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def value_histogram(base: DataFrame, bins: int = 50, q: float = 0.99) -> DataFrame:
    """Trimmed order values (below their 0.99 quantile) in equal-width bins."""
    return equal_width_histogram(tail_trim(base, "paid_total", q), "paid_total", bins)


def delivery_histogram(base: DataFrame) -> DataFrame:
    """Delivery days from 0 to under 120 in 40 bins of 3 days."""
    return fixed_width_histogram(base, "delivery_days", 0, 3, 40)


def payment_box(base: DataFrame, q: float = 0.99) -> DataFrame:
    """Box statistics of trimmed order values per main payment type.

    One global cut for all types, then per type quartiles (linear
    interpolation), whiskers at the last values inside 1.5 IQR, and the number
    of values outside the whiskers. Orders are first counted per type and value,
    and everything else reads those counts.
    """
    counts = pinned(base.where(F.col("paid_total").isNotNull() & F.col("payment_type").isNotNull())
                    .groupBy("payment_type", F.col("paid_total").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    cut = exact_quantiles(counts, "v", [q], weight="c").select("value").scalar()
    kept = pinned(counts.where(F.col("v") < cut))
    quartiles = exact_quantiles(kept, "v", [0.25, 0.5, 0.75], by=["payment_type"], weight="c")
    # One row per payment type; once stored, its size is known and it is broadcast while small.
    fences = pinned(quartiles.groupBy("payment_type")
                    .agg(*[F.max(F.when(F.col("q") == at, F.col("value"))).alias(name)
                           for name, at in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
                    .withColumn("reach", (F.col("q3") - F.col("q1")) * 1.5))
    inside = F.col("v").between(F.col("q1") - F.col("reach"), F.col("q3") + F.col("reach"))
    return (kept.join(fences, "payment_type").groupBy("payment_type", "q1", "median", "q3")
            .agg(F.sum("c").alias("n"), F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
                 F.sum(F.when(inside, 0).otherwise(F.col("c"))).alias("outliers"))
            .select("payment_type", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
            .orderBy("payment_type"))


def on_time_by_state(base: DataFrame) -> DataFrame:
    """States ranked by the on-time rate of their paid orders, lowest first."""
    rates = (base.where(F.col("customer_state").isNotNull() & F.col("on_time").isNotNull())
             .groupBy("customer_state")
             .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("on_time")).alias("t"))
             .withColumn("on_time_pct", round_half_even(F.col("t") * 100.0 / F.col("orders"), 1)))
    order = Window.orderBy(F.col("on_time_pct").asc(), F.col("customer_state").asc())
    return (rates.withColumn("position", F.row_number().over(order).cast("long"))
            .select("customer_state", "orders", "on_time_pct", "position"))


def on_time_by_state_month(fact: DataFrame) -> DataFrame:
    """On-time rate per customer state and purchase month of the KPI base."""
    return (kpi_base(fact)
            .where(F.col("customer_state").isNotNull() & F.col("on_time").isNotNull())
            .groupBy("customer_state", "month")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("on_time")).alias("on_time_orders"))
            .withColumn("on_time_pct", exact_mean(F.col("on_time_orders") * 100, F.col("orders"), 2))
            .select("customer_state", "month", "orders", "on_time_orders", "on_time_pct"))


# ---------------------------------------------------------------- commerce rollups


def seller_kpis(staged_items: DataFrame) -> DataFrame:
    """Per seller: items, distinct orders and products, sales, freight, mean price.

    Plain sums and counts combine map-side, and each distinct count is
    de-duplicated on (seller, value) before the per-seller merge, so a seller
    holding a tenth of all rows never moves its raw rows into one task.
    """
    price_n = F.count("price")
    price_c = F.sum(to_cents("price"))
    return staged_items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        from_cents(F.coalesce(price_c, F.lit(0))).alias("sales"),
        from_cents(F.coalesce(F.sum(to_cents("freight")), F.lit(0))).alias("freight_total"),
        F.when(price_n > 0, price_c.cast("double") / (price_n * 100.0)).alias("avg_price"),
    )


def category_monthly_sales(staged_items: DataFrame, staged_orders: DataFrame, products: DataFrame,
                           category_names: DataFrame) -> DataFrame:
    """Item sales per category (English where translated) and purchase month."""
    order_month = (staged_orders.where(F.col("purchased_at").isNotNull())
                   .groupBy("order_id").agg(F.min("purchased_at").alias("first_purchase"))
                   .select("order_id", month_start("first_purchase").alias("month")))
    product = one_row_per_key(products, "product_id").select("product_id", "product_category_name")
    # One English name per category; a repeated category keeps the smallest name.
    names = one_row_per_key(category_names.select("product_category_name", "product_category_name_english"),
                            "product_category_name")
    items = (staged_items.join(order_month, "order_id")
             .join(product, "product_id", "left")
             .join(names, "product_category_name", "left"))
    return (items.groupBy(F.coalesce("product_category_name_english", "product_category_name").alias("category"),
                          "month")
            .agg(F.count(F.lit(1)).alias("items"),
                 from_cents(F.coalesce(F.sum(to_cents("price")), F.lit(0))).alias("sales")))


def buyers(fact: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Account, state, person and month of every delivered order."""
    return (kpi_base(fact).select("customer_id", "customer_state", "month")
            .join(staged_customers.select("customer_id", F.col("customer_unique_id").alias("person")),
                  "customer_id", "left"))


def buying_months(base: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs of :func:`buyers` with the person's first month."""
    pairs = base.where(F.col("person").isNotNull()).select("person", "month").distinct()
    return pairs.join(pairs.groupBy("person").agg(F.min("month").alias("first_month")), "person")


def customer_cohorts(fact: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Persons by month of first purchase, and how many buy again in each later month.

    One row per (cohort_month, months_since) with a buyer. The cohort's size is
    its count at 0 months, found within the few rows of the finished cohort.
    """
    since = F.round(F.months_between("month", "first_month")).cast("long")
    counts = (buying_months(buyers(fact, staged_customers))
              .groupBy(F.col("first_month").alias("cohort_month"), since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("persons")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("persons"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention_pct", exact_mean(F.col("persons") * 100, F.col("cohort_size"), 2)))


def seller_states(sellers: DataFrame) -> DataFrame:
    """Seller ids with their state in trimmed upper case."""
    return sellers.select("seller_id", fold_upper(trim_space("seller_state")).alias("seller_state"))


def seller_delivery_performance(staged_items: DataFrame, staged_orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: delivered orders, on-time rate and mean delivery days.

    An order counts once in every state that sold one of its items. Sellers
    missing from ``sellers`` have a null state, which forms its own row.
    """
    sold_from = (staged_items.select("order_id", "seller_id").distinct()
                 .join(seller_states(sellers), "seller_id", "left")
                 .select("order_id", "seller_state").distinct())
    delivered = (staged_orders.where((F.col("order_status") == "delivered") & F.col("purchased_at").isNotNull())
                 .select("order_id", "delivery_days", (F.col("delivered_at") <= F.col("estimated_at")).alias("on_time")))
    return (sold_from.join(delivered, "order_id").groupBy("seller_state")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 exact_mean(F.count_if("on_time") * 100, F.count("on_time"), 2).alias("on_time_pct"),
                 exact_mean(F.sum("delivery_days"), F.count("delivery_days"), 1).alias("avg_delivery_days")))


def repeat_customers(fact: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Per month: buying accounts, buying persons, and persons seen earlier.

    A person's first month is one row per person, joined back to the
    distinct (person, month) pairs; both sides are keyed by person.
    """
    base = buyers(fact, staged_customers)
    counts = base.groupBy("month").agg(F.count_distinct("customer_id").alias("accounts"),
                                       F.count_distinct("person").alias("persons"))
    returning = (buying_months(base)
                 .groupBy("month").agg(F.count_if(F.col("month") > F.col("first_month")).alias("returning_persons")))
    return (counts.join(returning, "month", "left")
            .select("month", "accounts", "persons",
                    F.coalesce("returning_persons", F.lit(0)).cast("long").alias("returning_persons")))


# ---------------------------------------------------------------- estimates


def monthly_customers_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and orders per month."""
    return (kpi_base(fact).groupBy("month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
                 F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate")))


def order_value_quantiles_approx(base: DataFrame, probabilities: list[float] | None = None,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of paid order values with rank error 1/accuracy.

    ``percentile_approx`` merges fixed-size sketches, so its memory does not
    grow with the data, unlike an exact percentile.
    """
    ps = probabilities or [0.25, 0.5, 0.75, 0.9, 0.99]
    q = base.where(F.col("paid_total").isNotNull()).agg(
        F.percentile_approx("paid_total", ps, accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("qs").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("double"))


# ---------------------------------------------------------------- previews


def table_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """A repeatable preview: the first ``n`` fact rows by id, status, time, value."""
    order = [F.col("order_id").asc_nulls_last(), F.col("order_status").asc_nulls_last(),
             F.col("purchased_at").asc_nulls_last(), F.col("paid_total").asc_nulls_last()]
    top = fact.orderBy(*order).limit(n)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("position", "order_id", "order_status", "purchased_at", "item_count", "paid_total",
                    "payment_type"))


# ---------------------------------------------------------------- reviews

DELIVERY_STATUSES = ["on_time", "late", "unknown", "not_delivered"]


def order_delivery_outcome(fact: DataFrame) -> DataFrame:
    """One row per delivered order id: was it on time.

    A repeated order id keeps its latest delivery (ties prefer on time, then
    late, then unknown), picked by a partially aggregated ``max`` of a struct.
    """
    key = F.struct(F.col("delivered_at").isNotNull().alias("known"), F.col("delivered_at").alias("at"),
                   F.col("on_time").alias("on_time"))
    return (fact.where(F.col("order_status") == "delivered")
            .groupBy("order_id").agg(F.max(key).alias("k"))
            .select("order_id", F.col("k.on_time").alias("on_time"), F.lit(True).alias("delivered")))


def review_scores_by_delivery(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Review scores by the delivery outcome of the reviewed order.

    Reviews (exact repeats removed, with an order and a score) are joined to
    their order's outcome: on_time, late, unknown (delivered, times missing) or
    not_delivered. Per outcome: reviews, mean score, and the shares of low
    scores (1-2) and top scores (5), as percentages with 2 decimals.
    """
    scored = (dedupe_exact(reviews)
              .where(F.col("order_id").isNotNull() & F.col("review_score").isNotNull())
              .select("order_id", F.col("review_score").cast("long").alias("score")))
    outcome = order_delivery_outcome(fact)
    status = (F.when(F.col("delivered").isNull(), "not_delivered")
              .when(F.col("on_time"), "on_time").when(~F.col("on_time"), "late").otherwise("unknown"))
    n = F.count(F.lit(1))
    return (scored.join(outcome, "order_id", "left")
            .groupBy(status.alias("delivery_status"))
            .agg(n.alias("reviews"),
                 exact_mean(F.sum("score"), n, 2).alias("avg_score"),
                 exact_mean(F.count_if(F.col("score") <= 2) * 100, n, 2).alias("low_score_pct"),
                 exact_mean(F.count_if(F.col("score") == 5) * 100, n, 2).alias("top_score_pct")))
