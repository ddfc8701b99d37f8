"""Joins and comparisons that shuffle only rows that may match give what the plain ones give."""

from compare import diff_rows
from pyspark.sql import functions as F

from mercata.operators.bloom import IdSet, rows_with, rows_without
from mercata.operators.cleaning import distinct_with_copies, distinct_with_few_copies, rows_not_in

NAN = float("nan")
ROWS = [("a", 1, 0.0), ("a", 1, -0.0), ("b", None, NAN), ("b", None, NAN), (None, 2, 1.5), (None, None, None),
        (None, None, None), ("", 2, 1.5), *[(f"id{n}", n, n / 4) for n in range(200)]]
SCHEMA = "order_id string, n int, `the value` double"


def _same(left, right):
    return not diff_rows([tuple(r) for r in left.collect()], [tuple(r) for r in right.collect()])


def test_few_copies_are_counted_like_many(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    assert _same(distinct_with_few_copies(rows, "copies"), distinct_with_copies(rows, "copies"))


def test_rows_not_in_an_earlier_table(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).distinct()
    for earlier in (rows.where("n % 3 = 0 OR n IS NULL"), rows.where("false"), rows):
        assert _same(rows_not_in(rows, earlier), rows.subtract(earlier))


def test_rows_with_and_without_ids(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    ids = IdSet.of(spark.createDataFrame([("a",), ("a",), ("id7",), ("none",), (None,)], "order_id string"), "order_id")
    numbers = IdSet.of(spark.range(20, 30).select(F.col("id").cast("int").alias("n")), "n")
    wanted = F.coalesce(F.col("order_id").isin("a", "id7"), F.lit(False))
    numbered = F.coalesce(F.col("n").between(20, 29), F.lit(False))
    assert _same(rows_with(rows, ids), rows.where(wanted))
    assert _same(rows_without(rows, ids), rows.where(~wanted))
    assert _same(rows_without(rows, ids, numbers), rows.where(~wanted & ~numbered))


def test_rows_without_ids_shuffles_no_other_rows(spark):
    ids = IdSet.of(spark.createDataFrame([("a",)], "order_id string"), "order_id")
    rest = rows_without(spark.createDataFrame(ROWS, SCHEMA), ids)
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union") and plan.count("LeftAnti") == 1
