"""A hand-worked refresh: repeated rows, junk and missing times, invalid prices
and freight, a payment tie, an unknown customer. Expected values are worked
out by hand from the job definitions. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from mercata.operators import analytics as A
from mercata.operators import models as M
from mercata.operators import quality as Q
from mercata.operators.cleaning import coerce_timestamps, dedupe_exact

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-10 23:00:00", None, None, "2018-01-11 01:00:00", "2018-01-20 00:00:00"),
    ("o1", "c1", "delivered", "2018-01-10 23:00:00", None, None, "2018-01-11 01:00:00", "2018-01-20 00:00:00"),
    ("o2", "c2", "delivered", "2018-01-15 08:00:00", None, None, "2018-01-25 09:00:00", "2018-01-25 00:00:00"),
    ("o3", "c9", "delivered", "2018-01-20 12:00:00", None, None, "junk", "2018-02-01 00:00:00"),
    ("o4", "c1", "delivered", "2018-03-01 00:00:00", None, None, "2018-03-05 00:00:00", "2018-03-05 00:00:00"),
    ("o5", "c2", "canceled", "2018-03-02 00:00:00", None, None, None, "2018-03-20 00:00:00"),
    ("o6", "c1", "delivered", None, None, None, "2018-03-09 00:00:00", "2018-03-10 00:00:00"),
    (None, "c1", "delivered", "2018-03-03 00:00:00", None, None, None, None),
]
ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                "order_approved_at string, order_delivered_carrier_date string, "
                "order_delivered_customer_date string, order_estimated_delivery_date string")
CUSTOMERS = [("c1", "u1", 1, " São Paulo ", "sp"), ("c2", "u2", 2, "RIO", "rj")]
CUSTOMER_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code_prefix long, "
                   "customer_city string, customer_state string")
ITEMS = [("o1", 1, "p1", "s1", "x", 100.0, 10.0), ("o1", 2, "p1", "s2", "x", 0.0, 5.0),
         ("o2", 1, "p2", "s1", "x", 50.0, -1.0), ("o2", 2, None, "s1", "x", 9.0, 1.0),
         ("o4", 1, "p3", "s3", "x", 20.0, 0.0)]
ITEM_SCHEMA = ("order_id string, order_item_id long, product_id string, seller_id string, "
               "shipping_limit_date string, price double, freight_value double")
PAYMENTS = [("o1", 1, "voucher", 1, 15.0), ("o1", 2, "credit_card", 3, 100.0), ("o2", 1, "boleto", 1, 25.0),
            ("o2", 2, "voucher", 1, 25.0), ("o3", 1, "not_defined", 1, 0.0), ("o4", 1, "credit_card", 2, 20.0)]
PAYMENT_SCHEMA = ("order_id string, payment_sequential long, payment_type string, payment_installments long, "
                  "payment_value double")


@pytest.fixture(scope="module")
def frames(spark):
    raw_orders = coerce_timestamps(dedupe_exact(spark.createDataFrame(ORDERS, ORDER_SCHEMA)))
    raw_payments = dedupe_exact(spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA))
    staged = dict(
        orders=M.stage_orders(raw_orders),
        customers=M.stage_customers(spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)),
        items=M.stage_items(dedupe_exact(spark.createDataFrame(ITEMS, ITEM_SCHEMA))),
        payments=M.stage_payments(raw_payments),
    )
    fact = M.fact_orders(staged["orders"], staged["customers"], staged["items"], staged["payments"],
                         processed_at=dt.datetime(2018, 4, 1))
    return raw_orders, raw_payments, staged, fact


def test_staged_orders_days_and_on_time(frames):
    _, _, _, fact = frames
    rows = {r["order_id"]: r for r in fact.collect()}
    assert len(fact.collect()) == 6
    assert (rows["o1"]["delivery_days"], rows["o1"]["on_time"]) == (1, True)
    assert (rows["o2"]["delivery_days"], rows["o2"]["on_time"]) == (10, False)
    assert (rows["o3"]["delivery_days"], rows["o3"]["on_time"]) == (None, None)
    assert rows["o3"]["customer_city"] is None
    assert (rows["o4"]["delivery_days"], rows["o4"]["on_time"]) == (4, True)
    assert (rows["o6"]["delivery_days"], rows["o6"]["on_time"]) == (None, True)
    assert rows["o1"]["customer_city"] == "são paulo" and rows["o1"]["customer_state"] == "SP"
    assert rows["o2"]["payment_type"] == "boleto"
    assert (rows["o1"]["item_count"], rows["o1"]["subtotal"], rows["o1"]["freight_total"]) == (2, 100.0, 15.0)
    assert rows["o3"]["paid_total"] == 0.0 and rows["o3"]["payment_count"] is None


def test_monthly_mart(frames):
    _, _, _, fact = frames
    got = [tuple(r) for r in M.monthly_kpis(fact).orderBy("month").collect()]
    assert got == [
        (dt.date(2018, 1, 1), "2018-01", 3, 3, 165.0, 55.0, 15.0, 3, 1.0, 50.0, 5.5, 1, 1),
        (dt.date(2018, 3, 1), "2018-03", 1, 1, 20.0, 20.0, 0.0, 1, 1.0, 100.0, 4.0, 1, 0),
    ]


def test_trend_needs_three_points(frames):
    _, _, _, fact = frames
    series = A.kpi_period(M.monthly_kpis(fact), "2018-01", "2018-12", "revenue")
    assert all(r["trend"] is None for r in A.linear_trend(series).collect())


def test_rule_suites(frames):
    raw_orders, raw_payments, _, _ = frames
    orders = Q.evaluate_rules(raw_orders, Q.RULE_SUITES["orders"])
    payments = Q.evaluate_rules(raw_payments, Q.RULE_SUITES["order_payments"])
    rates = {r["table_name"]: (r["rules"], r["passed"], r["pass_pct"])
             for r in Q.pass_rate(orders.unionByName(payments)).collect()}
    assert rates == {"orders": (5, 3, 60.0), "order_payments": (3, 2, 66.7)}
    failed = {(r["column_name"], r["rule"]) for r in Q.failures(orders).collect()}
    assert failed == {("order_id", "not_null"), ("order_purchase_timestamp", "not_null")}


def test_share_exactly_at_tolerance_passes(spark):
    df = spark.createDataFrame([(i if i < 9 else None,) for i in range(10)], "v long")
    row = Q.evaluate_rules(df, [Q.Rule("t", "v", "not_null", mostly=0.9)]).first()
    assert (row["evaluated"], row["unexpected"], row["passed"]) == (10, 1, True)


def test_histogram_edges_and_constant_column(spark):
    values = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 10]], "v double")
    hist = A.equal_width_histogram(values, "v", 5).collect()
    assert [r["count"] for r in hist] == [2, 2, 1, 0, 1]
    assert sum(r["count"] for r in hist) == 6
    const = A.equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 50).collect()
    assert [(r["bin"], r["count"]) for r in const] == [(1, 2)]
    assert A.tail_trim(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v").count() == 0


def test_delivery_bins_bounds(spark):
    days = spark.createDataFrame([(-1,), (0,), (2,), (3,), (119,), (120,), (None,)], "delivery_days long")
    hist = {r["bin"]: r["count"] for r in A.delivery_histogram(days).collect()}
    assert len(hist) == 40 and hist[1] == 2 and hist[2] == 1 and hist[40] == 1 and sum(hist.values()) == 4


def test_three_decimal_amounts_round_by_their_scaled_double(spark):
    from mercata.functions import round_half_away

    amounts = [1.005, 1.115, 2.675, -1.115, 0.125]
    rounded = spark.createDataFrame([(a,) for a in amounts], "a double").select(round_half_away("a", 2)).collect()
    assert [row[0] for row in rounded] == [1.0, 1.12, 2.68, -1.12, 0.13]
