"""DuckDB SQL that states the row counts a layered refresh writes, used to test it.

Raw and validated tables hold the distinct rows of their source; staged
tables, the fact and the mart follow the commerce statements.
"""

from __future__ import annotations

from mercata.plans.commerce_sql import STAGED_CTES

# Warehouse table name and source view of the nine ingested tables.
_SOURCES = [("orders", "shop_orders"), ("customers", "shop_customers"), ("order_items", "order_items"),
            ("products", "products"), ("sellers", "sellers"), ("order_payments", "order_payments"),
            ("order_reviews", "order_reviews"), ("geolocation", "geolocation"),
            ("product_category_translation", "category_names")]

_LAYER_ROWS = ",\nlayer_rows AS (\n" + "\nUNION ALL ".join(
    [f"SELECT '{layer}_{t}' AS table_name, '{layer}' AS layer, (SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) "
     f"AS rows, (SELECT count(*) FROM information_schema.columns WHERE table_name = '{src}') AS columns"
     for layer in ("raw", "validated") for t, src in _SOURCES]
    + ["SELECT 'stg_orders', 'stg', (SELECT count(*) FROM stg_orders), 8",
       "SELECT 'stg_customers', 'stg', (SELECT count(*) FROM stg_customers), 4",
       "SELECT 'stg_order_items', 'stg', (SELECT count(*) FROM stg_items), 7",
       "SELECT 'stg_order_payments', 'stg', (SELECT count(*) FROM stg_payments), 5",
       "SELECT 'fact_orders', 'fact', (SELECT count(*) FROM fact), 21",
       "SELECT 'mart_monthly_kpis', 'mart', (SELECT count(*) FROM mart), 13"]) + "\n)\n"

WRITTEN_TABLE_ROWS_SQL = STAGED_CTES + _LAYER_ROWS + "SELECT table_name, layer, CAST(rows AS BIGINT) AS rows FROM layer_rows"

WAREHOUSE_PROFILE_SQL = STAGED_CTES + _LAYER_ROWS + """
SELECT table_name, layer, CAST(rows AS BIGINT) AS rows, CAST(columns AS BIGINT) AS columns,
       CAST((SELECT count(*) FROM layer_rows) AS BIGINT) AS table_count
FROM layer_rows"""

STAGING_SOURCES_SQL = STAGED_CTES + """
SELECT scenario, table_name, source_table, CAST(staged_rows AS BIGINT) AS staged_rows FROM (
  SELECT 'raw_only' AS scenario, 'orders' AS table_name, 'raw_orders' AS source_table,
         (SELECT count(*) FROM stg_orders) AS staged_rows
  UNION ALL SELECT 'raw_only', 'order_payments', 'raw_order_payments', (SELECT count(*) FROM stg_payments)
  UNION ALL SELECT 'with_validated', 'orders', 'validated_orders', (SELECT count(*) FROM stg_orders)
  UNION ALL SELECT 'with_validated', 'order_payments', 'validated_order_payments',
            (SELECT count(*) FROM stg_payments))"""
