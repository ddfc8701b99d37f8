"""DuckDB SQL that states what the commerce jobs return, used to test them.

Each constant is a complete query over views named after the source tables
(``shop_orders``, ``order_items`` ...). The staging steps are repeated as
common table expressions so every statement stands alone. Money is summed in
whole cents and means are rounded from exact integer ratios, half away from
zero, as the jobs define them.
"""

from __future__ import annotations

# ISO date-time text (date, space or T, time, optional fraction).
_ISO = r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?'"


def _ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), {_ISO}) "
            f"THEN TRY_CAST(trim({col}) AS TIMESTAMP) END")


def _ratio(num: str, den: str) -> str:
    """Whole-number ratio rounded half away from zero (den > 0)."""
    return (f"(CASE WHEN ({den}) > 0 THEN CASE WHEN ({num}) >= 0 "
            f"THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END END)")


STAGED_CTES = f"""
WITH raw_orders AS (SELECT DISTINCT * FROM shop_orders),
stg_orders AS (
  SELECT order_id, customer_id, order_status, purchased_at, approved_at, delivered_at, estimated_at,
         CAST(date_diff('day', CAST(purchased_at AS DATE), CAST(delivered_at AS DATE)) AS BIGINT) AS delivery_days
  FROM (SELECT order_id, customer_id, order_status,
               {_ts('order_purchase_timestamp')} AS purchased_at,
               {_ts('order_approved_at')} AS approved_at,
               {_ts('order_delivered_customer_date')} AS delivered_at,
               {_ts('order_estimated_delivery_date')} AS estimated_at
        FROM raw_orders WHERE order_id IS NOT NULL)
),
norm_customers AS (
  SELECT customer_id, customer_unique_id,
         lower(regexp_replace(customer_city, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS customer_city,
         upper(regexp_replace(customer_state, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS customer_state
  FROM shop_customers WHERE customer_id IS NOT NULL
),
stg_customers AS (
  SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, customer_city, customer_state
  FROM norm_customers
  ORDER BY customer_id, customer_unique_id NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST
),
stg_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, price, freight,
         round((price + freight) * 100) / 100 AS line_total
  FROM (SELECT order_id, order_item_id, product_id, seller_id,
               CASE WHEN NOT isnan(price) AND price > 0 THEN price END AS price,
               CASE WHEN NOT isnan(freight_value) AND freight_value >= 0 THEN freight_value END AS freight
        FROM (SELECT DISTINCT * FROM order_items)
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
),
stg_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments AS installments,
         round(payment_value * 100) / 100 AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
  WHERE order_id IS NOT NULL AND payment_value > 0 AND NOT isnan(payment_value)
),
items_by_order AS (
  SELECT order_id, count(*) AS item_count, count(DISTINCT product_id) AS product_count,
         count(DISTINCT seller_id) AS seller_count,
         coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) / 100.0 AS subtotal,
         coalesce(sum(CAST(round(freight * 100) AS BIGINT)), 0) / 100.0 AS freight_total,
         coalesce(sum(CAST(round(line_total * 100) AS BIGINT)), 0) / 100.0 AS items_total
  FROM stg_items GROUP BY order_id
),
payments_by_order AS (
  SELECT order_id, sum(CAST(round(payment_value * 100) AS BIGINT)) / 100.0 AS paid_total,
         count(*) AS payment_count, max(installments) AS max_installments,
         first(payment_type ORDER BY payment_value DESC, payment_sequential, payment_type) AS payment_type
  FROM stg_payments GROUP BY order_id
),
fact AS (
  SELECT o.order_id, o.customer_id, c.customer_city, c.customer_state, o.order_status, o.purchased_at,
         o.approved_at, o.delivered_at, o.estimated_at, o.delivery_days,
         o.delivered_at <= o.estimated_at AS on_time,
         coalesce(i.item_count, 0) AS item_count, coalesce(i.product_count, 0) AS product_count,
         coalesce(i.seller_count, 0) AS seller_count, coalesce(i.subtotal, 0) AS subtotal,
         coalesce(i.freight_total, 0) AS freight_total, coalesce(p.paid_total, 0) AS paid_total,
         p.payment_count, p.max_installments, p.payment_type
  FROM stg_orders o
  LEFT JOIN items_by_order i ON o.order_id = i.order_id
  LEFT JOIN payments_by_order p ON o.order_id = p.order_id
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
),
kpi_base AS (
  SELECT *, CAST(date_trunc('month', purchased_at) AS DATE) AS month
  FROM fact WHERE order_status = 'delivered' AND purchased_at IS NOT NULL
),
base_sums AS (
  SELECT customer_state, month, count(DISTINCT order_id) AS order_count,
         count(DISTINCT customer_id) AS customer_count,
         CAST(sum(CAST(round(paid_total * 100) AS BIGINT)) AS BIGINT) AS paid_c,
         CAST(sum(CAST(round(freight_total * 100) AS BIGINT)) AS BIGINT) AS freight_c,
         count(*) AS n, CAST(sum(item_count) AS BIGINT) AS items,
         coalesce(count_if(on_time), 0) AS on_time_n, count(on_time) AS known,
         CAST(sum(delivery_days) AS BIGINT) AS days, count(delivery_days) AS days_n,
         coalesce(count_if(payment_type = 'credit_card'), 0) AS card_orders,
         coalesce(count_if(payment_type = 'boleto'), 0) AS boleto_orders,
         GROUPING(customer_state) AS whole
  FROM kpi_base GROUP BY GROUPING SETS ((month), (customer_state, month))
),
kpis AS (
  SELECT customer_state, month, strftime(month, '%Y-%m') AS month_label, order_count, customer_count,
         paid_c / 100.0 AS revenue, {_ratio('paid_c', 'n')} / 100.0 AS avg_ticket,
         freight_c / 100.0 AS freight_total, items AS item_count,
         {_ratio('items * 100', 'n')} / 100.0 AS avg_items,
         {_ratio('on_time_n * 10000', 'known')} / 100.0 AS on_time_pct,
         {_ratio('days * 10', 'days_n')} / 10.0 AS avg_delivery_days,
         card_orders, boleto_orders, whole
  FROM base_sums
),
mart AS (
  SELECT month, month_label, order_count, customer_count, revenue, avg_ticket, freight_total, item_count,
         avg_items, on_time_pct, avg_delivery_days, card_orders, boleto_orders
  FROM kpis WHERE whole = 1
),
dist AS (
  SELECT paid_total, delivery_days, item_count, on_time, payment_type, customer_state FROM fact
  WHERE paid_total > 0
)
"""

STAGED_ORDERS_SQL = STAGED_CTES + "SELECT * FROM stg_orders"
STAGED_CUSTOMERS_SQL = STAGED_CTES + "SELECT * FROM stg_customers"
STAGED_ITEMS_SQL = STAGED_CTES + "SELECT * FROM stg_items"
STAGED_PAYMENTS_SQL = STAGED_CTES + "SELECT * FROM stg_payments"
ITEMS_BY_ORDER_SQL = STAGED_CTES + "SELECT * FROM items_by_order"
PAYMENTS_BY_ORDER_SQL = STAGED_CTES + "SELECT * FROM payments_by_order"
MONTHLY_KPIS_SQL = STAGED_CTES + "SELECT * FROM mart ORDER BY month"
MONTHLY_KPIS_BY_STATE_SQL = STAGED_CTES + """
SELECT customer_state, month, month_label, order_count, customer_count, revenue, avg_ticket, freight_total,
       item_count, avg_items, on_time_pct, avg_delivery_days, card_orders, boleto_orders
FROM kpis WHERE whole = 0"""

REVENUE_PERIOD_SQL = STAGED_CTES + """
SELECT month, month_label, CAST(revenue AS DOUBLE) AS value FROM mart
WHERE month_label BETWEEN '2022-03' AND '2023-06' ORDER BY month"""

REVENUE_STATS_SQL = STAGED_CTES + """
SELECT count(revenue) AS n, avg(revenue) AS mean, median(revenue) AS median, stddev_samp(revenue) AS stddev,
       min(revenue) AS min_value, max(revenue) AS max_value
FROM mart WHERE month_label BETWEEN '2022-03' AND '2023-06'"""

ON_TIME_TREND_SQL = STAGED_CTES + """,
series AS (
  SELECT month, month_label, row_number() OVER (ORDER BY month) - 1 AS position,
         CAST(coalesce(on_time_pct, 0) AS DOUBLE) AS value
  FROM mart WHERE month_label BETWEEN '2021-01' AND '2023-12'
),
fit AS (SELECT regr_slope(value, position) AS b, regr_intercept(value, position) AS a, count(*) AS n FROM series)
SELECT month, month_label, position, value, CASE WHEN n >= 3 THEN a + b * position END AS trend
FROM series, fit ORDER BY month"""

ORDERS_TREND_BY_STATE_SQL = STAGED_CTES + """,
series AS (
  SELECT customer_state, month,
         row_number() OVER (PARTITION BY customer_state ORDER BY month) - 1 AS position,
         CAST(coalesce(order_count, 0) AS DOUBLE) AS value
  FROM kpis WHERE whole = 0 AND customer_state IS NOT NULL
),
fit AS (
  SELECT customer_state, regr_slope(value, position) AS b, regr_intercept(value, position) AS a, count(*) AS n
  FROM series GROUP BY customer_state
)
SELECT s.customer_state, s.month, s.position, s.value, CASE WHEN f.n >= 3 THEN f.a + f.b * s.position END AS trend
FROM series s JOIN fit f USING (customer_state)"""

KPI_LONG_SQL = STAGED_CTES + """
SELECT month_label, 'card_orders' AS measure, CAST(card_orders AS DOUBLE) AS value FROM mart
UNION ALL SELECT month_label, 'boleto_orders', CAST(boleto_orders AS DOUBLE) FROM mart
UNION ALL SELECT month_label, 'order_count', CAST(order_count AS DOUBLE) FROM mart
UNION ALL SELECT month_label, 'revenue', CAST(revenue AS DOUBLE) FROM mart"""

SEASONALITY_SQL = STAGED_CTES + """
SELECT CAST(month(month) AS INTEGER) AS month_number,
       ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(month)] AS month_name,
       avg(order_count) AS avg_orders, avg(revenue) AS avg_revenue
FROM mart GROUP BY 1, 2 ORDER BY 1"""

DISTRIBUTION_BASE_SQL = STAGED_CTES + "SELECT * FROM dist"

TAIL_TRIM_SQL = STAGED_CTES + """
SELECT paid_total FROM dist
WHERE paid_total < (SELECT quantile_cont(paid_total, 0.99) FROM dist WHERE paid_total IS NOT NULL)"""

VALUE_HISTOGRAM_SQL = STAGED_CTES + """,
vals AS (
  SELECT paid_total AS v FROM dist
  WHERE paid_total < (SELECT quantile_cont(paid_total, 0.99) FROM dist WHERE paid_total IS NOT NULL)
),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w,
             CASE WHEN min(v) = max(v) THEN 1 ELSE 50 END AS nb FROM vals),
bins AS (SELECT i AS bin FROM range(1, 51) t(i)),
edges AS (
  SELECT bin, CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 1) * w END AS lower,
         CASE WHEN nb = 1 THEN hi ELSE lo + bin * w END AS upper, nb
  FROM bins, b WHERE bin <= nb AND lo IS NOT NULL
)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM vals WHERE v >= e.lower AND (v < e.upper OR e.bin = e.nb)) AS count
FROM edges e ORDER BY e.bin"""

DELIVERY_HISTOGRAM_SQL = STAGED_CTES + """,
bins AS (SELECT i AS bin FROM range(1, 41) t(i))
SELECT bin, CAST(3 * (bin - 1) AS DOUBLE) AS lower, CAST(3 * bin AS DOUBLE) AS upper,
       (SELECT count(*) FROM dist WHERE delivery_days >= 3 * (bin - 1) AND delivery_days < 3 * bin) AS count
FROM bins ORDER BY bin"""

PAYMENT_BOX_SQL = STAGED_CTES + """,
rows_ AS (SELECT payment_type, paid_total AS v FROM dist WHERE paid_total IS NOT NULL AND payment_type IS NOT NULL),
kept AS (SELECT * FROM rows_ WHERE v < (SELECT quantile_cont(v, 0.99) FROM rows_)),
q AS (
  SELECT payment_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM kept GROUP BY payment_type
),
w AS (
  SELECT q.payment_type, min(CASE WHEN k.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN k.v END) AS lower_whisker,
         max(CASE WHEN k.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN k.v END) AS upper_whisker
  FROM q JOIN kept k USING (payment_type) GROUP BY q.payment_type
)
SELECT q.payment_type, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM kept k WHERE k.payment_type = q.payment_type
          AND (k.v < w.lower_whisker OR k.v > w.upper_whisker)) AS outliers
FROM q JOIN w USING (payment_type)"""

ON_TIME_BY_STATE_SQL = STAGED_CTES + """,
r AS (
  SELECT customer_state, count(*) AS orders, round_even(100.0 * count_if(on_time) / count(*), 1) AS on_time_pct
  FROM dist WHERE customer_state IS NOT NULL AND on_time IS NOT NULL GROUP BY customer_state
)
SELECT customer_state, orders, on_time_pct,
       row_number() OVER (ORDER BY on_time_pct, customer_state) AS position
FROM r"""

ON_TIME_BY_STATE_MONTH_SQL = STAGED_CTES + f"""
SELECT customer_state, month, count(*) AS orders, count_if(on_time) AS on_time_orders,
       {_ratio('count_if(on_time) * 10000', 'count(*)')} / 100.0 AS on_time_pct
FROM kpi_base WHERE customer_state IS NOT NULL AND on_time IS NOT NULL GROUP BY customer_state, month"""

SELLER_KPIS_SQL = STAGED_CTES + """
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
       coalesce(sum(CAST(round(price * 100) AS BIGINT)), 0) / 100.0 AS sales,
       coalesce(sum(CAST(round(freight * 100) AS BIGINT)), 0) / 100.0 AS freight_total,
       sum(CAST(round(price * 100) AS BIGINT)) / (count(price) * 100.0) AS avg_price
FROM stg_items GROUP BY seller_id"""

CATEGORY_MONTHLY_SALES_SQL = STAGED_CTES + """,
order_month AS (
  SELECT order_id, CAST(date_trunc('month', min(purchased_at)) AS DATE) AS month
  FROM stg_orders WHERE purchased_at IS NOT NULL GROUP BY order_id
),
product AS (
  SELECT DISTINCT ON (product_id) product_id, product_category_name FROM products
  WHERE product_id IS NOT NULL
  ORDER BY product_id, product_category_name NULLS LAST, product_name_lenght NULLS LAST,
           product_description_lenght NULLS LAST, product_photos_qty NULLS LAST, product_weight_g NULLS LAST,
           product_length_cm NULLS LAST, product_height_cm NULLS LAST, product_width_cm NULLS LAST
)
SELECT coalesce(n.product_category_name_english, p.product_category_name) AS category, m.month,
       count(*) AS items, coalesce(sum(CAST(round(i.price * 100) AS BIGINT)), 0) / 100.0 AS sales
FROM stg_items i JOIN order_month m USING (order_id)
LEFT JOIN product p USING (product_id)
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
GROUP BY 1, 2"""

REPEAT_CUSTOMERS_SQL = STAGED_CTES + """,
b AS (
  SELECT k.customer_id, k.month, c.customer_unique_id AS person
  FROM kpi_base k LEFT JOIN stg_customers c USING (customer_id)
),
firsts AS (SELECT person, min(month) AS first_month FROM b WHERE person IS NOT NULL GROUP BY person)
SELECT b.month, count(DISTINCT b.customer_id) AS accounts, count(DISTINCT b.person) AS persons,
       count(DISTINCT CASE WHEN f.first_month < b.month THEN b.person END) AS returning_persons
FROM b LEFT JOIN firsts f USING (person) GROUP BY b.month"""

TABLE_PREVIEW_SQL = STAGED_CTES + """
SELECT row_number() OVER (ORDER BY order_id NULLS LAST, order_status NULLS LAST, purchased_at NULLS LAST,
                                    paid_total NULLS LAST) AS position,
       order_id, order_status, purchased_at, item_count, paid_total, payment_type
FROM fact
ORDER BY order_id NULLS LAST, order_status NULLS LAST, purchased_at NULLS LAST, paid_total NULLS LAST
LIMIT 5"""

DISTINCT_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

COERCED_ORDER_TIMES_SQL = f"""
SELECT order_id, customer_id, order_status, {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
       order_approved_at, {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders"""

ONE_PRODUCT_PER_ID_SQL = """
SELECT DISTINCT ON (product_id) * FROM products WHERE product_id IS NOT NULL
ORDER BY product_id, product_category_name NULLS LAST, product_name_lenght NULLS LAST,
         product_description_lenght NULLS LAST, product_photos_qty NULLS LAST, product_weight_g NULLS LAST,
         product_length_cm NULLS LAST, product_height_cm NULLS LAST, product_width_cm NULLS LAST"""

KPI_EXPORT_PERIOD_SQL = STAGED_CTES + "SELECT * FROM mart WHERE month_label BETWEEN '2022-01' AND '2022-12'"

REVIEW_SCORES_BY_DELIVERY_SQL = STAGED_CTES + f""",
outcome AS (
  SELECT order_id, first(on_time ORDER BY delivered_at IS NOT NULL DESC, delivered_at DESC NULLS LAST,
                               on_time DESC NULLS LAST) AS on_time
  FROM fact WHERE order_status = 'delivered' GROUP BY order_id
),
scored AS (
  SELECT r.order_id, CAST(r.review_score AS BIGINT) AS score,
         CASE WHEN o.order_id IS NULL THEN 'not_delivered' WHEN o.on_time THEN 'on_time'
              WHEN NOT o.on_time THEN 'late' ELSE 'unknown' END AS delivery_status
  FROM (SELECT DISTINCT * FROM order_reviews) r LEFT JOIN outcome o USING (order_id)
  WHERE r.order_id IS NOT NULL AND r.review_score IS NOT NULL
)
SELECT delivery_status, count(*) AS reviews,
       {_ratio('sum(score) * 100', 'count(*)')} / 100.0 AS avg_score,
       {_ratio('count_if(score <= 2) * 10000', 'count(*)')} / 100.0 AS low_score_pct,
       {_ratio('count_if(score = 5) * 10000', 'count(*)')} / 100.0 AS top_score_pct
FROM scored GROUP BY delivery_status"""

CUSTOMER_COHORTS_SQL = STAGED_CTES + """,
b AS (
  SELECT DISTINCT c.customer_unique_id AS person, k.month
  FROM kpi_base k JOIN stg_customers c USING (customer_id) WHERE c.customer_unique_id IS NOT NULL
),
f AS (SELECT person, month, min(month) OVER (PARTITION BY person) AS cohort_month FROM b),
sizes AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS persons, cohort_size,
       (2 * 10000 * count(*) + cohort_size) // (2 * cohort_size) / 100.0 AS retention_pct
FROM f JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_size"""

SELLER_STATE_DELIVERY_SQL = STAGED_CTES + f""",
sold AS (
  SELECT DISTINCT i.order_id, upper(regexp_replace(s.seller_state, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS seller_state
  FROM stg_items i LEFT JOIN sellers s USING (seller_id)
)
SELECT seller_state, count(DISTINCT order_id) AS order_count,
       {_ratio("100 * 100 * count_if(delivered_at <= estimated_at)", "count(delivered_at <= estimated_at)")} / 100.0
         AS on_time_pct,
       {_ratio("10 * sum(delivery_days)", "count(delivery_days)")} / 10.0 AS avg_delivery_days
FROM sold JOIN stg_orders USING (order_id)
WHERE order_status = 'delivered' AND purchased_at IS NOT NULL GROUP BY seller_state"""

ZIP_POINTS_SQL = """
  SELECT geolocation_zip_code_prefix AS zip_prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng,
         count(*) AS points
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -32
  GROUP BY geolocation_zip_code_prefix"""

SHIPPING_ROUTES_SQL = STAGED_CTES + f""",
points AS ({ZIP_POINTS_SQL}),
buyers AS (
  SELECT c.customer_id, c.customer_state, min(r.customer_zip_code_prefix) AS zip
  FROM stg_customers c JOIN shop_customers r ON r.customer_id = c.customer_id
   AND r.customer_unique_id IS NOT DISTINCT FROM c.customer_unique_id
   AND lower(regexp_replace(r.customer_city, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IS NOT DISTINCT FROM c.customer_city
   AND upper(regexp_replace(r.customer_state, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IS NOT DISTINCT FROM c.customer_state
  GROUP BY ALL
),
shipments AS (
  SELECT upper(regexp_replace(s.seller_state, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS seller_state, b.customer_state,
         i.freight, pow(sin(radians(p.lat - q.lat) / 2), 2)
                    + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(p.lng - q.lng) / 2), 2) AS chord
  FROM stg_items i
  JOIN (SELECT DISTINCT order_id, customer_id FROM stg_orders WHERE customer_id IS NOT NULL) o USING (order_id)
  LEFT JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  LEFT JOIN points p ON p.zip_prefix = s.seller_zip_code_prefix
  LEFT JOIN points q ON q.zip_prefix = b.zip
)
SELECT seller_state, customer_state, count(*) AS items, count(chord) AS located_items,
       avg(2 * 6371 * atan2(sqrt(chord), sqrt(1 - chord))) AS avg_distance_km, avg(freight) AS avg_freight
FROM shipments GROUP BY ALL"""

ORDER_BACKLOG_SQL = f"""
WITH o AS (
  SELECT min({_ts('order_purchase_timestamp')}) AS bought, max({_ts('order_approved_at')}) AS approved,
         max({_ts('order_delivered_carrier_date')}) AS sent, max({_ts('order_delivered_customer_date')}) AS delivered
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING bought IS NOT NULL AND coalesce(count_if(order_status IN ('canceled', 'unavailable')), 0) = 0
     AND (coalesce(count_if(order_status = 'delivered'), 0) = 0 OR delivered IS NOT NULL)
),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(bought AS DATE)), max(CAST(bought AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM o
)
SELECT day,
       coalesce(count_if(NOT coalesce(sent < day + 1, false) AND NOT coalesce(approved < day + 1, false) AND bought IS NOT NULL), 0)
         AS awaiting_approval,
       coalesce(count_if(NOT coalesce(sent < day + 1, false) AND approved < day + 1), 0) AS awaiting_dispatch,
       coalesce(count_if(sent < day + 1), 0) AS in_transit
FROM days LEFT JOIN o ON bought < day + 1 AND NOT coalesce(delivered < day + 1, false)
GROUP BY day"""

REVENUE_RECONCILIATION_SQL = STAGED_CTES + """,
p AS (
  SELECT order_id, payment_value AS v, row_number() OVER (PARTITION BY order_id, payment_sequential, payment_type,
         payment_installments, payment_value) AS copy
  FROM order_payments
),
o AS (
  SELECT order_id, count(*) FILTER (order_status = 'delivered') AS delivered,
         count(*) FILTER (order_status = 'delivered' AND purchased_at IS NOT NULL) AS dated
  FROM stg_orders GROUP BY order_id
),
judged AS (
  SELECT CASE WHEN copy > 1 THEN 'repeat' WHEN p.order_id IS NULL THEN 'no_order_id'
              WHEN v IS NULL OR isnan(v) OR v <= 0 THEN 'invalid_value' WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN delivered = 0 THEN 'not_delivered' WHEN dated = 0 THEN 'no_purchase_time' ELSE 'counted' END AS reason,
         CASE WHEN v IS NULL OR isnan(v) THEN 0 ELSE CAST(round(v * 100) AS BIGINT) END AS cents, dated
  FROM p LEFT JOIN o ON p.order_id = o.order_id
)
SELECT r.reason, count(cents) AS payments, coalesce(sum(cents), 0) / 100.0 AS amount,
       coalesce(sum(CASE WHEN r.reason = 'counted' THEN cents * dated END), 0) / 100.0 AS revenue
FROM (SELECT unnest(['repeat', 'no_order_id', 'invalid_value', 'unknown_order', 'not_delivered', 'no_purchase_time',
                     'counted']) AS reason) r LEFT JOIN judged USING (reason)
GROUP BY r.reason"""

ANONYMOUS_ORDERS_SQL = STAGED_CTES + """,
r AS (
  SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, f.*, c.customer_unique_id AS person
  FROM fact f JOIN stg_customers c ON f.customer_id = c.customer_id WHERE purchased_at IS NOT NULL
),
a AS (SELECT *, count(DISTINCT person) OVER (PARTITION BY month, customer_state, customer_city) >= 10 AS city_out FROM r),
b AS (SELECT *, city_out OR count(DISTINCT CASE WHEN NOT city_out THEN person END)
                            OVER (PARTITION BY month, customer_state) >= 10 AS state_out FROM a),
c AS (SELECT *, state_out OR count(DISTINCT CASE WHEN NOT state_out THEN person END)
                             OVER (PARTITION BY month) >= 10 AS month_out FROM b),
d AS (SELECT *, month_out OR count(DISTINCT CASE WHEN NOT month_out THEN person END) OVER () >= 10 AS any_out FROM c)
SELECT CASE WHEN month_out THEN month END AS month, CASE WHEN state_out THEN customer_state END AS customer_state,
       CASE WHEN city_out THEN customer_city END AS customer_city, order_status, item_count, paid_total, payment_type, on_time
FROM d WHERE any_out"""
