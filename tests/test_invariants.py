"""Invariants that hold whatever the data: counts add up, jobs are idempotent,
and results do not depend on how the data is partitioned."""

from __future__ import annotations

from compare import diff_rows
from pyspark.sql import functions as F

from mercata.operators.cleaning import dedupe_exact
from mercata.operators.models import kpi_base
from mercata.plans import commerce
from mercata.sources.tables import read_table


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_has_one_row_per_staged_order(spark, odd):
    assert commerce.fact_orders(spark, odd).count() == commerce.stage_orders(spark, odd).count()


def test_mart_revenue_equals_paid_totals_of_its_base(spark, odd):
    fact = commerce.build_fact(spark, odd)
    paid = kpi_base(fact).agg(F.sum(F.round(F.col("paid_total") * 100).cast("long"))).first()[0]
    revenue = commerce.monthly_kpis(spark, odd).agg(F.sum(F.round(F.col("revenue") * 100).cast("long"))).first()[0]
    assert paid == revenue


def test_histogram_counts_add_up(spark, odd):
    trimmed = commerce.tail_trim(spark, odd).count()
    assert commerce.value_histogram(spark, odd).agg(F.sum("count")).first()[0] == trimmed
    base = commerce.distribution_base(spark, odd)
    kept = base.where("delivery_days >= 0 AND delivery_days < 120").count()
    assert commerce.delivery_histogram(spark, odd).agg(F.sum("count")).first()[0] == kept


def test_dedupe_is_idempotent(spark, odd):
    once = dedupe_exact(read_table(spark, odd, "order_items"))
    twice = dedupe_exact(once)
    assert once.count() == twice.count()
    assert not diff_rows(_rows(once), _rows(twice))


def test_results_do_not_depend_on_partitioning(spark, odd):
    jobs = [commerce.monthly_kpis, commerce.payment_box, commerce.seller_kpis, commerce.stage_customers]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([_rows(job(spark, odd)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert not diff_rows(a, b)
