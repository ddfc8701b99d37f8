"""Positions and ranks over a total order, against a brute-force sort."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from mercata.operators.ordering import rank_within, with_position


@pytest.mark.parametrize("partitions", [None, 7])
def test_positions_follow_the_order_with_extra_columns(spark, partitions):
    # A permutation of 0..19999 with a second column that the sort does not use.
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).alias("v"), (F.col("id") % 3).alias("g"))
    rows = with_position(df, [F.col("v").asc()], partitions=partitions).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 20001))
    assert all(r["position"] == r["v"] + 1 for r in rows)


@pytest.mark.parametrize("partitions", [None, 4])
def test_ranks_restart_in_every_group_even_when_one_group_dominates(spark, partitions):
    # Group 0 holds most rows, as a hot layer or key would.
    df = spark.range(0, 5000).select(F.col("id").alias("v"),
                                     F.when(F.col("id") % 10 == 0, 1).otherwise(0).alias("g"))
    rows = rank_within(df, "g", [F.col("v").desc()], partitions=partitions).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["g"]].append((-r["v"], r["rank"]))
    for members in groups.values():
        members.sort()
        assert [rank for _, rank in members] == list(range(len(members)))


def test_ties_and_nulls_get_distinct_adjacent_positions(spark):
    df = spark.createDataFrame([(None,), (2,), (1,), (2,), (None,)], "v long")
    rows = with_position(df, [F.col("v").asc_nulls_last()]).orderBy("position").collect()
    assert [r["v"] for r in rows] == [1, 2, 2, None, None]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]


def test_exact_quantiles_match_percentile(spark):
    from mercata.operators.quantiles import exact_quantiles

    # Repeated values, a hot group and a one-value group.
    rows = [("a", float(i % 37)) for i in range(3000)] + [("b", float(i)) for i in range(11)] + [("c", 5.0)]
    rows += [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", qs, by=["g"]).collect()}
    want = df.groupBy("g").agg(F.percentile("v", qs).alias("p")).collect()
    for r in want:
        for q, value in zip(qs, r["p"]):
            assert abs(got[(r["g"], q)] - value) < 1e-9, (r["g"], q, got[(r["g"], q)], value)
    spread = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", qs, by=["g"], partitions=5).collect()}
    assert spread == got
    whole = {r["q"]: r["value"] for r in exact_quantiles(df, "v", qs).collect()}
    expect = df.agg(F.percentile("v", qs)).first()[0]
    assert all(abs(whole[q] - e) < 1e-9 for q, e in zip(qs, expect))
