"""Declarative data-quality rules evaluated as Spark aggregates.

A rule suite is a list of :class:`Rule`. All not-null, in-set and between
rules of one table are evaluated in a single aggregate (one scan); each
uniqueness rule is a grouped count on its column. Results are rows of
(table_name, column_name, rule, passed, evaluated, unexpected).

Semantics: not-null evaluates every row; the other rules ignore nulls.
Uniqueness counts every row of a repeated value as unexpected. A rule passes
when nothing was evaluated or when the good share is at least ``mostly``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.functions import round_half_even, share_at_least

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("evaluated", T.LongType()),
    T.StructField("unexpected", T.LongType()),
])


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str  # not_null, unique, in_set or between
    mostly: float = 1.0
    values: tuple = field(default_factory=tuple)
    low: float | None = None
    high: float | None = None


ORDER_STATUS_SET = ("delivered", "shipped", "processing", "canceled", "invoiced", "unavailable",
                    "created", "approved")
PAYMENT_TYPE_SET = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# The declared suites: eleven rules on orders, payments and products.
RULE_SUITES: dict[str, list[Rule]] = {
    "orders": [
        Rule("orders", "order_id", "not_null"),
        Rule("orders", "order_id", "unique"),
        Rule("orders", "customer_id", "not_null"),
        Rule("orders", "order_status", "in_set", values=ORDER_STATUS_SET),
        Rule("orders", "order_purchase_timestamp", "not_null", mostly=0.90),
    ],
    "order_payments": [
        Rule("order_payments", "order_id", "not_null"),
        Rule("order_payments", "payment_value", "between", mostly=0.99, low=0.01, high=100000),
        Rule("order_payments", "payment_type", "in_set", values=PAYMENT_TYPE_SET),
    ],
    "products": [
        Rule("products", "product_id", "not_null"),
        Rule("products", "product_id", "unique"),
        Rule("products", "product_weight_g", "between", mostly=0.95, low=1, high=100000),
    ],
}


def _unexpected(rule: Rule, c: Column) -> Column:
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind == "between":
        return c.isNotNull() & ~c.between(rule.low, rule.high)
    raise ValueError(f"rule kind {rule.kind!r} is not a row-level rule")


def _evaluated(rule: Rule, c: Column) -> Column:
    return F.lit(True) if rule.kind == "not_null" else c.isNotNull()


def _finish(df: DataFrame, mostly_by_index: dict[int, float]) -> DataFrame:
    passed = F.lit(True)
    for idx, mostly in mostly_by_index.items():
        passed = F.when(F.col("i") == idx, share_at_least(F.col("evaluated") - F.col("unexpected"),
                                                          F.col("evaluated"), mostly)).otherwise(passed)
    passed = F.when(F.col("evaluated") == 0, F.lit(True)).otherwise(passed)
    return df.select("table_name", "column_name", "rule", passed.alias("passed"),
                     F.col("evaluated").cast("long"), F.col("unexpected").cast("long"), "i")


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate ``rules`` on ``df``; one result row per rule, in rule order."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_level = []
    for i, r in enumerate(rules):
        if r.column not in df.columns:
            parts.append(spark.createDataFrame(
                [(r.table, r.column, r.kind, False, 0, 0, i)],
                "table_name string, column_name string, rule string, passed boolean, evaluated long, "
                "unexpected long, i int"))
        elif r.kind == "unique":
            parts.append(_unique(df, r, i))
        else:
            row_level.append((i, r))
    if row_level:
        aggs = []
        for i, r in row_level:
            c = F.col(r.column)
            aggs.append(F.struct(
                F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                F.lit(r.kind).alias("rule"),
                F.count_if(_evaluated(r, c)).alias("evaluated"),
                F.count_if(_unexpected(r, c)).alias("unexpected"),
                F.lit(i).alias("i")))
        # One aggregate evaluates every row-level rule of the table in one scan.
        scanned = df.select(*{r.column for _, r in row_level}).agg(*[a.alias(f"r{k}") for k, a in enumerate(aggs)])
        rows = scanned.select(F.inline(F.array(*[F.col(f"r{k}") for k in range(len(aggs))])))
        parts.append(_finish(rows, {i: r.mostly for i, r in row_level}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("i").drop("i")


def _unique(df: DataFrame, rule: Rule, index: int) -> DataFrame:
    """Rows whose value occurs twice or more; grouped count on the column."""
    counts = df.where(F.col(rule.column).isNotNull()).groupBy(rule.column).agg(F.count(F.lit(1)).alias("n"))
    summary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("evaluated"),
                         F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("unexpected"))
    rows = summary.select(F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
                          F.lit(rule.kind).alias("rule"), "evaluated", "unexpected", F.lit(index).alias("i"))
    return _finish(rows, {index: rule.mostly})


def with_broken_rules(df: DataFrame, rules: list[Rule], name: str = "broken_rules") -> DataFrame:
    """Add to each row the list of rules it breaks, as sorted texts "column kind".

    A row breaks a rule that counts it as unexpected, whatever the rule's
    tolerance. ``df`` is read once more for each uniqueness rule. Values that
    occur twice or more are found by a partial aggregate and joined back.
    """
    marked, texts = df, []
    for i, rule in enumerate(sorted(rules, key=lambda r: f"{r.column} {r.kind}")):
        if rule.kind == "unique":
            flag = f"__repeated_{i}"
            repeated = (df.where(F.col(rule.column).isNotNull()).groupBy(rule.column)
                        .agg((F.count(F.lit(1)) > 1).alias(flag)).where(flag))
            marked = marked.join(repeated, rule.column, "left")
            broken = F.col(flag)
        else:
            broken = _unexpected(rule, F.col(rule.column))
        texts.append(F.when(broken, f"{rule.column} {rule.kind}"))
    return marked.select(*df.columns, F.array_compact(F.array(*texts)).alias(name))


def not_null_rules(df: DataFrame, table: str, mostly: float) -> list[Rule]:
    """A not-null rule with the same tolerance for every column of ``df``."""
    return [Rule(table, c, "not_null", mostly=mostly) for c in df.columns]


def pass_rate(results: DataFrame) -> DataFrame:
    """Per table: rules run, rules passed and the pass percentage (1 dp, half even)."""
    return (results.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("rules"), F.count_if(F.col("passed")).alias("passed"))
            .withColumn("pass_pct", round_half_even(F.col("passed") * 100.0 / F.col("rules"), 1))
            .orderBy("table_name"))


def failures(results: DataFrame) -> DataFrame:
    """The failed rules with their table, column and rule kind."""
    return results.where(~F.col("passed")).select("table_name", "column_name", "rule")


def totals(results: DataFrame, tables_published: Column | int) -> DataFrame:
    """Overall totals: rules run, rules passed, tables published with rows."""
    published = tables_published if isinstance(tables_published, Column) else F.lit(tables_published)
    return results.agg(F.count(F.lit(1)).alias("rules_run"),
                       F.count_if(F.col("passed")).alias("rules_passed")) \
                  .withColumn("tables_published", published.cast("long"))


def required_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per required name: whether ``df`` has a column of exactly that name."""
    spark: SparkSession = df.sparkSession
    present = set(df.columns)
    return spark.createDataFrame([(n, n in present) for n in names], "column_name string, present boolean")
