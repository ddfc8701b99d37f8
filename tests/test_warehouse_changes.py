"""Jobs that change a warehouse or attach to it: deliveries, erasure, quarantine, free metrics."""

from __future__ import annotations

from collections import Counter

import pytest

from mercata.operators.quality import Rule, with_broken_rules
from mercata.plans import warehouse_jobs
from mercata.sources.csv import COMMON_NULL_TOKENS, read_csv
from mercata.sources.events import metric_text
from mercata.sources.tables import read_table

ORDER_TABLES = {"orders": "shop_orders", "customers": "shop_customers", "order_items": "order_items",
                "order_payments": "order_payments"}


def rows(df, *leave_out):
    return Counter(tuple(r) for r in df.drop(*leave_out).collect())


def test_rows_name_the_rules_they_break(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), (None, 9.0), (None, None), ("b", 2.0)],
                               "id string, size double")
    rules = [Rule("t", "size", "between", mostly=0.1, low=1, high=5), Rule("t", "id", "unique"),
             Rule("t", "id", "not_null")]
    found = {(r["id"], str(r["size"])): r["broken_rules"] for r in with_broken_rules(df, rules).collect()}
    assert found == {("a", "1.0"): ["id unique"], ("a", "nan"): ["id unique", "size between"],
                     (None, "9.0"): ["id not_null", "size between"],
                     (None, "None"): ["id not_null"], ("b", "2.0"): []}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_quarantine_lists_what_the_rules_count(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    listed = Counter((r["table_name"], rule) for r in warehouse_jobs.quality_quarantine(spark, folder).collect()
                     for rule in r["broken_rules"])
    counted = {(r["table_name"], f"{r['column_name']} {r['rule']}"): r["unexpected"]
               for r in warehouse_jobs.quality_validation(spark, folder).collect()}
    assert listed == Counter({k: n for k, n in counted.items() if n})


def test_source_profiles_keep_every_metric(spark, odd):
    found = {(r["job_name"], r["metric"]): r["value"] for r in
             warehouse_jobs.lineage_custom_metrics(spark, odd).collect()}
    assert len(found) == 70
    orders = read_table(spark, odd, "shop_orders")
    assert found["profile_orders", "rowCount"] == str(orders.count())
    assert found["profile_orders", "nulls_order_id"] == str(orders.where("order_id IS NULL").count())
    assert found["profile_orders", "hasNulls"] == "true"
    assert [metric_text(v) for v in (10**20, 1e20, 0.00001, False)] == [
        "100000000000000000000", "100000000000000000000", "0.00001", "false"]


def test_markers_of_missing_values_and_booleans(spark, tmp_path):
    path = tmp_path / "made_up.csv"
    path.write_text("order_id,flag,amount\n1,true,1.5\n2,#N/A,nan\n3,False,-1.#IND\n4,TRUE,2\n5,,n/a\n")
    df = read_csv(spark, str(path), null_tokens=COMMON_NULL_TOKENS)
    assert [t for _, t in df.dtypes] == ["string", "boolean", "double"]
    assert [tuple(r) for r in df.collect()] == [("1", True, 1.5), ("2", None, None), ("3", False, None),
                                                ("4", True, 2.0), ("5", None, None)]
    assert dict(read_csv(spark, str(path)).dtypes)["flag"] == "string"
