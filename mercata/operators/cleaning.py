"""Generic clean-up of raw tables: repeats, header names, time columns, keys."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.functions import coerce_to_timestamp, nulls_last_key
from mercata.operators.bloom import blocks_for, filter_of, tested
from mercata.session import pinned


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, comparing every column.

    Nulls equal nulls and NaN equals NaN. Spark plans this as a hash
    aggregate with a map-side partial step, so a value repeated on a third of
    all rows is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def distinct_with_copies(df: DataFrame, copies: str) -> DataFrame:
    """:func:`dedupe_exact` with the number of equal rows in column ``copies``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(copies))


def distinct_with_few_copies(df: DataFrame, copies: str) -> DataFrame:
    """:func:`distinct_with_copies` for large tables in which most rows are different.

    A filter over hashes of the rows finds those that surely have no copy. Only
    the others are shuffled and compared. ``df`` is read several times.
    """
    hashed = df.withColumn("row_hash", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    blocks = blocks_for(df.count())
    repeated = pinned(filter_of(hashed, "row_hash", blocks, hits=2))
    judged = tested(hashed, "row_hash", repeated, blocks, "may_repeat")
    columns = [F.col(f"`{c}`") for c in df.columns]
    single = judged.where("NOT may_repeat").select(*columns, F.lit(1).cast("long").alias(copies))
    return single.unionByName(distinct_with_copies(judged.where("may_repeat").select(*columns), copies))


def rows_not_in(df: DataFrame, earlier: DataFrame) -> DataFrame:
    """The different rows of ``df`` that ``earlier`` does not have, comparing every column.

    Only rows whose hash may be on both sides are shuffled and compared. Both
    tables are read several times.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]

    def shared(rows: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select(F.xxhash64(*columns).alias("row_hash"))
        blocks = blocks_for(others.count())
        return tested(rows.select(*columns, F.xxhash64(*columns).alias("row_hash")), "row_hash",
                      pinned(filter_of(others, "row_hash", blocks)), blocks, "may_be_shared")

    possible = pinned(shared(earlier, df).where("may_be_shared").select(*columns))
    judged = shared(df, possible)
    return (judged.where("NOT may_be_shared").select(*columns)
            .unionByName(judged.where("may_be_shared").select(*columns).subtract(possible)))


_EDGE_WS = re.compile(r"^\s+|\s+$")


def normalize_header(name: str) -> str:
    """Lower-case, trim, and turn each remaining space into ``_`` one for one."""
    return _EDGE_WS.sub("", name.lower()).replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_header`; values are unchanged."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def is_time_column(name: str) -> bool:
    """Columns whose name mentions ``date`` or ``timestamp`` hold times."""
    return "date" in name or "timestamp" in name


def coerce_timestamps(df: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Cast time columns (by name) to ``timestamp_ntz``; bad text becomes null.

    By default only ISO date-times of real calendar dates survive. ``formats``
    adds datetime patterns (for example ``"dd/MM/yyyy HH:mm"``) tried in order
    on text that is not ISO. Other columns, including ``order_approved_at``,
    keep their type.
    """
    def coerce(c: str) -> Column:
        parsed = coerce_to_timestamp(df, c)
        if formats and isinstance(df.schema[c].dataType, T.StringType):
            text = F.trim(F.col(c))
            parsed = F.coalesce(parsed, *[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz")
                                          for f in formats])
        return parsed

    return df.select(*[coerce(c).alias(c) if is_time_column(c) else F.col(c) for c in df.columns])


def one_row_per_key(df: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """Keep one row per non-null ``key``: the first by ``order_by``, nulls last.

    ``order_by`` defaults to the remaining columns in table order. The pick is
    ``min`` of a struct, an aggregate with a map-side partial step, so a hot
    key never lands whole in one task (a window over the key would).
    """
    rest = order_by if order_by is not None else [c for c in df.columns if c != key]
    others = [c for c in df.columns if c != key]
    payload = F.struct(*[F.col(c).alias(c) for c in others])
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min(F.struct(nulls_last_key(*rest).alias("k"), payload.alias("row"))).alias("m")))
    return picked.select(key, *[F.col("m.row")[c].alias(c) for c in others]).select(*df.columns)
