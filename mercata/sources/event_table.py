"""A run-event log for many small deliveries, stored in few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions import month_start, parse_event_time
from mercata.sources.warehouse import Warehouse

EVENTS_PER_FILE = 100_000


class EventTable:
    """Events in a warehouse table. Each delivery counts once, however often it is sent."""

    def __init__(self, warehouse: Warehouse, name: str = "landed_events"):
        self.warehouse = warehouse
        self.name = name

    def read(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def append(self, delivery: str, events: DataFrame) -> int:
        """Add the events of a delivery; returns how many were added, none if it is known already."""
        return self.warehouse.append(self.name, events, delivery)

    def compact(self, events_per_file: int = EVENTS_PER_FILE) -> int:
        """Bring the events of each month into few files; returns the number of events.

        A month gets one file for each started ``events_per_file`` events.
        Events without a readable time are kept together as one month. Readers
        see the old files until all new ones are written.
        """
        events = self.read().withColumn("_month", event_month())
        # One row per calendar month.
        sizes = sorted(events.groupBy("_month").count().collect(), key=lambda row: str(row["_month"]))
        plan, first = [], 0
        for month, count in sizes:
            files = -(-count // events_per_file)
            plan.append((month, first, files))
            first += files
        months = self.warehouse.spark.createDataFrame(plan, "month date, first long, files long")
        # Equal events are dealt by their place in the log, so they do not end up in one file.
        dealt = (events.withColumn("_spread", F.monotonically_increasing_id())
                 .join(F.broadcast(months), F.col("_month").eqNullSafe(F.col("month")))
                 .withColumn("_part", F.col("first") + F.pmod(F.xxhash64("_spread"), F.col("files"))))
        rows = self.warehouse.rearrange(self.name, dealt.select(*self.read().columns, "_part"), "_part")
        self.warehouse.drop_superseded(self.name)
        return rows

    def files_by_month(self) -> DataFrame:
        """Rows (month, events, files): how many events a month has and how many files hold them."""
        return (self.read().select(event_month().alias("month"), F.input_file_name().alias("file"))
                .groupBy("month", "file").count()
                .groupBy("month").agg(F.sum("count").alias("events"), F.count(F.lit(1)).alias("files")))


def event_month() -> Column:
    """First day of the month of an event, in UTC; null without a readable time."""
    return month_start(parse_event_time("eventTime"))
