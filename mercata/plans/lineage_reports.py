"""Lineage reports over the ``lineage_events`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import lineage as L
from mercata.sources.tables import read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's run-event table."""
    return read_table(spark, folder, "lineage_events")


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dataset edges of complete events with occurrence counts."""
    return L.edges(events(spark, folder))


def lineage_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset on an edge with its layer and short label."""
    return L.nodes(L.edges(events(spark, folder)))


def lineage_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets placed in layer columns with rank and centred offset."""
    return L.layout(L.nodes(L.edges(events(spark, folder))))


def lineage_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs and outputs of each job's newest complete event."""
    return L.jobs(events(spark, folder))


def lineage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete event with input and output counts, OK or INCOMPLETE."""
    return L.audit(events(spark, folder))


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of event, job, dataset, edge and audit counts."""
    return L.summary(events(spark, folder))


def lineage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run metrics of complete events as typed columns."""
    return L.metrics(events(spark, folder))


def lineage_reachability(spark: SparkSession, folder: str) -> DataFrame:
    """Every downstream dataset of each dataset with the fewest hops."""
    return L.reachability(L.edges(events(spark, folder)))


def job_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, start, end and duration per run id."""
    return L.run_durations(events(spark, folder))


def recent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events newest first with 1-based positions."""
    return L.recent_events(events(spark, folder))


def lineage_job_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset each job read or wrote, with event counts."""
    return L.job_datasets(events(spark, folder))


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last write of each dataset, its newest upstream dataset, and whether it is stale."""
    return L.freshness(events(spark, folder))
