"""DuckDB SQL that states what the rule checks return, used to test them."""

from __future__ import annotations

_ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                  "order_delivered_carrier_date", "order_delivered_customer_date",
                  "order_estimated_delivery_date"]

NOT_NULL_ORDERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS evaluated, count(*) - count({c}) AS unexpected, "
    f"count(*) = 0 OR (count({c})) >= 0.90 * count(*) AS passed FROM shop_orders"
    for c in _ORDER_COLUMNS)


def _unique(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0) AS evaluated, "
            f"coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) AS unexpected, "
            f"coalesce(sum(CASE WHEN n > 1 THEN n ELSE 0 END), 0) = 0 AS passed "
            f"FROM (SELECT {column}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})")


UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _unique("shop_orders", "order_id"), _unique("products", "product_id"), _unique("order_reviews", "review_id")])

ALLOWED_VALUES_SQL = """
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(order_status) AS evaluated,
       count_if(order_status NOT IN ('delivered', 'shipped', 'processing', 'canceled', 'invoiced', 'unavailable',
                                     'created', 'approved')) AS unexpected,
       count_if(order_status NOT IN ('delivered', 'shipped', 'processing', 'canceled', 'invoiced', 'unavailable',
                                     'created', 'approved')) = 0 AS passed
FROM shop_orders
UNION ALL
SELECT 'order_payments', 'payment_type', count(payment_type),
       count_if(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')),
       count_if(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) = 0
FROM order_payments"""


def _between(table: str, column: str, lo: str, hi: str, mostly: str) -> str:
    bad = f"count_if(NOT ({column} BETWEEN {lo} AND {hi}) OR isnan({column}))"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS evaluated, "
            f"{bad} AS unexpected, "
            f"count({column}) = 0 OR (count({column}) - {bad}) >= {mostly} * count({column}) AS passed "
            f"FROM {table}")


BOUNDED_VALUES_SQL = "\nUNION ALL\n".join([
    _between("order_payments", "payment_value", "0.01", "100000", "0.99"),
    _between("products", "product_weight_g", "1", "100000", "0.95")])

# Rule results of the validation step: the eleven declared rules on the raw
# layer (exact repeats removed, purchase times coerced).
_RAW_RULES = r"""
WITH o AS (
  SELECT order_id, customer_id, order_status,
         CASE WHEN regexp_full_match(trim(order_purchase_timestamp),
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
              THEN TRY_CAST(trim(order_purchase_timestamp) AS TIMESTAMP) END AS purchased
  FROM (SELECT DISTINCT * FROM shop_orders)
),
p AS (SELECT DISTINCT * FROM order_payments),
pr AS (SELECT DISTINCT * FROM products),
oid AS (SELECT order_id, count(*) AS n FROM o WHERE order_id IS NOT NULL GROUP BY 1),
pid AS (SELECT product_id, count(*) AS n FROM pr WHERE product_id IS NOT NULL GROUP BY 1),
counts AS (
  SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, 1.0 AS mostly,
         (SELECT count(*) FROM o) AS evaluated, (SELECT count(*) FROM o WHERE order_id IS NULL) AS unexpected
  UNION ALL SELECT 'orders', 'order_id', 'unique', 1.0, (SELECT coalesce(sum(n), 0) FROM oid),
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM oid)
  UNION ALL SELECT 'orders', 'customer_id', 'not_null', 1.0, (SELECT count(*) FROM o),
         (SELECT count(*) FROM o WHERE customer_id IS NULL)
  UNION ALL SELECT 'orders', 'order_status', 'in_set', 1.0, (SELECT count(order_status) FROM o),
         (SELECT count(*) FROM o WHERE order_status NOT IN ('delivered', 'shipped', 'processing', 'canceled',
                                                            'invoiced', 'unavailable', 'created', 'approved'))
  UNION ALL SELECT 'orders', 'order_purchase_timestamp', 'not_null', 0.90, (SELECT count(*) FROM o),
         (SELECT count(*) FROM o WHERE purchased IS NULL)
  UNION ALL SELECT 'order_payments', 'order_id', 'not_null', 1.0, (SELECT count(*) FROM p),
         (SELECT count(*) FROM p WHERE order_id IS NULL)
  UNION ALL SELECT 'order_payments', 'payment_value', 'between', 0.99, (SELECT count(payment_value) FROM p),
         (SELECT count(*) FROM p WHERE NOT (payment_value BETWEEN 0.01 AND 100000) OR isnan(payment_value))
  UNION ALL SELECT 'order_payments', 'payment_type', 'in_set', 1.0, (SELECT count(payment_type) FROM p),
         (SELECT count(*) FROM p WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card',
                                                            'not_defined'))
  UNION ALL SELECT 'products', 'product_id', 'not_null', 1.0, (SELECT count(*) FROM pr),
         (SELECT count(*) FROM pr WHERE product_id IS NULL)
  UNION ALL SELECT 'products', 'product_id', 'unique', 1.0, (SELECT coalesce(sum(n), 0) FROM pid),
         (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM pid)
  UNION ALL SELECT 'products', 'product_weight_g', 'between', 0.95, (SELECT count(product_weight_g) FROM pr),
         (SELECT count(*) FROM pr WHERE NOT (product_weight_g BETWEEN 1 AND 100000) OR isnan(product_weight_g))
),
results AS (
  SELECT table_name, column_name, rule,
         evaluated = 0 OR (evaluated - unexpected) >= mostly * evaluated AS passed,
         CAST(evaluated AS BIGINT) AS evaluated, CAST(unexpected AS BIGINT) AS unexpected
  FROM counts
)
"""

RULE_RESULTS_SQL = _RAW_RULES + "SELECT * FROM results"

ORDER_RULE_RESULTS_SQL = _RAW_RULES + "SELECT * FROM results WHERE table_name = 'orders'"

PASS_RATE_SQL = _RAW_RULES + """
SELECT table_name, count(*) AS rules, count_if(passed) AS passed,
       round_even(100.0 * count_if(passed) / count(*), 1) AS pass_pct
FROM results GROUP BY table_name"""

FAILED_RULES_SQL = _RAW_RULES + "SELECT table_name, column_name, rule FROM results WHERE NOT passed"

VALIDATION_TOTALS_SQL = _RAW_RULES + """
SELECT count(*) AS rules_run, count_if(passed) AS rules_passed,
       (SELECT count(*) FROM (
          SELECT 1 FROM (SELECT 1 FROM shop_orders LIMIT 1) UNION ALL SELECT 1 FROM (SELECT 1 FROM shop_customers LIMIT 1)
          UNION ALL SELECT 1 FROM (SELECT 1 FROM order_items LIMIT 1) UNION ALL SELECT 1 FROM (SELECT 1 FROM products LIMIT 1)
          UNION ALL SELECT 1 FROM (SELECT 1 FROM sellers LIMIT 1) UNION ALL SELECT 1 FROM (SELECT 1 FROM order_payments LIMIT 1)
          UNION ALL SELECT 1 FROM (SELECT 1 FROM order_reviews LIMIT 1)
          UNION ALL SELECT 1 FROM (SELECT 1 FROM geolocation LIMIT 1)
          UNION ALL SELECT 1 FROM (SELECT 1 FROM category_names LIMIT 1))) AS tables_published
FROM results"""

REQUIRED_MART_COLUMNS_SQL = """
SELECT column_name, true AS present
FROM (VALUES ('on_time_pct'), ('month_label'), ('avg_delivery_days')) AS t(column_name)"""

# Column and the table and column that it refers to.
_REFERRED = [("shop_orders", "customer_id", "shop_customers", "customer_id"),
             ("order_items", "order_id", "shop_orders", "order_id"),
             ("order_payments", "order_id", "shop_orders", "order_id"),
             ("order_reviews", "order_id", "shop_orders", "order_id"),
             ("order_items", "product_id", "products", "product_id"),
             ("order_items", "seller_id", "sellers", "seller_id"),
             ("products", "product_category_name", "category_names", "product_category_name"),
             ("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
             ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix")]

BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if(lost) = 0 AS passed, count(*) AS evaluated, "
    f"count_if(lost) AS unexpected, count(DISTINCT CASE WHEN lost THEN v END) AS missing_values "
    f"FROM (SELECT {c} AS v, {c} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) AS lost "
    f"FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL)"
    for t, c, target, key in _REFERRED)
