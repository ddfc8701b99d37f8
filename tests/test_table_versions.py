"""Table versions: failed writes, buckets and what is removed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mercata.session import new_run_folder
from mercata.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_folder(spark, "versions"))


def numbers(warehouse, name="raw_numbers"):
    return sorted(row["id"] for row in warehouse.read(name).collect())


def test_a_failed_write_leaves_the_old_rows(spark, warehouse):
    warehouse.replace("raw_numbers", spark.range(5))
    halfway = spark.range(0, 100, 1, 4).select(
        F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id"))
    files = set(os.listdir(f"{warehouse.root}/raw_numbers"))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="made to fail"):
            write("raw_numbers", halfway)
        assert numbers(warehouse) == [0, 1, 2, 3, 4]
    assert set(os.listdir(f"{warehouse.root}/raw_numbers")) == files


def test_a_table_is_read_while_it_is_replaced(spark, warehouse):
    warehouse.replace("raw_numbers", spark.range(5))
    assert warehouse.replace("raw_numbers", warehouse.read("raw_numbers").where("id > 2")) == 2
    assert warehouse.append("raw_numbers", warehouse.read("raw_numbers")) == 2
    assert numbers(warehouse) == [3, 3, 4, 4]
    assert warehouse.tables() == ["raw_numbers"]


def test_only_own_old_versions_are_removed(spark, warehouse, monkeypatch):
    warehouse.replace("raw_numbers", spark.range(5))
    monkeypatch.setattr(Warehouse, "_own", set())
    warehouse.replace("raw_numbers", spark.range(6))
    warehouse.replace("raw_numbers", spark.range(7))
    left = warehouse.drop_superseded("raw_numbers")
    assert len(left) == 2 and left == warehouse.superseded("raw_numbers")
    assert spark.read.parquet(left[0]).count() == 5
    assert numbers(warehouse) == list(range(7))


def test_buckets_are_replaced_one_by_one(spark, warehouse):
    rows = spark.range(1000).withColumn("version", F.lit(1))
    assert warehouse.create_bucketed("fact_numbers", rows, "id", 8) == 1000
    before = warehouse.version("fact_numbers")
    bucket = rows.where("id = 77").select(warehouse.bucket_of("fact_numbers")).first()[0]
    old = warehouse.read("fact_numbers", [bucket])
    assert 50 < old.count() < 300
    warehouse.replace_buckets("fact_numbers", old.withColumn("version", F.lit(2)), [bucket])
    after = warehouse.version("fact_numbers")
    assert len(set(before.folders) & set(after.folders)) == 7 and len(after.folders) == 8
    assert warehouse.read("fact_numbers").where("version = 2").count() == old.count()
    assert numbers(warehouse, "fact_numbers") == list(range(1000))
    # A bucket may lose all its rows, and so may the table.
    warehouse.replace_buckets("fact_numbers", rows.limit(0), range(8))
    assert warehouse.read("fact_numbers").count() == 0 and warehouse.read("fact_numbers").columns == ["id", "version"]
