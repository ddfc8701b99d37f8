"""Source tables and the manifest that maps them to warehouse names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SourceEntry:
    """One source of the refresh: warehouse name, source file stem, format."""

    table: str
    source: str
    fmt: str = "parquet"

    def dataset(self, namespace: str) -> str:
        """Lineage name of the landed source file."""
        return f"file://{namespace}/in/{self.table}.csv"


# The nine marketplace exports, in load order, as (warehouse table, source stem).
MARKETPLACE_SOURCES = [
    ("orders", "shop_orders"),
    ("customers", "shop_customers"),
    ("order_items", "order_items"),
    ("products", "products"),
    ("sellers", "sellers"),
    ("order_payments", "order_payments"),
    ("order_reviews", "order_reviews"),
    ("geolocation", "geolocation"),
    ("product_category_translation", "category_names"),
]


def marketplace_manifest(fmt: str = "parquet") -> list[SourceEntry]:
    return [SourceEntry(table, source, fmt) for table, source in MARKETPLACE_SOURCES]


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
