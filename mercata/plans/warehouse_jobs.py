"""Jobs that run the layered refresh into a fresh warehouse and report on it.

Each job writes under a new folder inside the session's shared folder
(``spark.checkpoint.dir``), so runs never collide and nothing is written to
a machine-local path on a cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions import last_path_segment, parse_event_time
from mercata.operators import models as M
from mercata.operators import quality as Q
from mercata.operators.buyer_sketches import buyers_by_period, monthly_sketches
from mercata.operators.lineage import all_metrics
from mercata.plans import commerce
from mercata.plans.commerce import EXPORT_PERIOD, build_mart
from mercata.plans.refresh import (
    RESULTS_FILE,
    LayeredRefresh,
    RefreshStopped,
    read_quality_results,
    table_profile as profile_tables,
    write_quality_results,
)
from mercata.session import new_run_folder, pinned
from mercata.sources.csv import read_csv, write_single_csv
from mercata.sources.events import OPEN_EVENT_SCHEMA, EventLog
from mercata.sources.tables import marketplace_manifest, read_table
from mercata.sources.warehouse import Warehouse


def run_refresh(spark: SparkSession, folder: str, purpose: str = "warehouse", **kwargs) -> LayeredRefresh:
    """Run one refresh into a new warehouse folder and return it."""
    refresh = LayeredRefresh(spark, folder, new_run_folder(spark, purpose), **kwargs)
    refresh.run()
    return refresh


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full refresh; one row per written table with its row count."""
    return run_refresh(spark, folder).result.tables(spark)


def refresh_restart(spark: SparkSession, folder: str, stop_after: str = "validate") -> DataFrame:
    """Stop a refresh after ``stop_after``, run it again in the same warehouse.

    Every write replaces its table, so the second attempt reaches the same
    state as an uninterrupted run; the event log keeps both attempts.
    """
    root = new_run_folder(spark, "restart")
    try:
        LayeredRefresh(spark, folder, root).run(stop_after=stop_after)
    except RefreshStopped:
        pass
    second = LayeredRefresh(spark, folder, root)
    second.run()
    return second.result.tables(spark)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every warehouse table after a refresh."""
    return profile_tables(run_refresh(spark, folder).wh)


def lineage_emit(spark: SparkSession, folder: str) -> DataFrame:
    """The events one refresh writes, with names shortened to their last segment."""
    e = run_refresh(spark, folder).events.read()

    def short(c: str):
        return F.transform(F.coalesce(F.col(c), F.array()), lambda d: last_path_segment(d["name"]))

    return e.select(F.col("job.name").alias("job_name"), F.col("eventType").alias("event_type"),
                    F.col("run.runId").alias("run_id"), parse_event_time("eventTime").alias("event_time"),
                    short("inputs").alias("inputs"), short("outputs").alias("outputs"),
                    F.col("run.facets.dataQualityMetrics.rowCount").try_cast("long").alias("row_count"))


def _write_and_read(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, name))
    warehouse.replace(name, rows)
    return warehouse.read(name)


def write_staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``stg_orders`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "stg_orders", commerce.stage_orders(spark, folder))


def write_staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``stg_customers`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "stg_customers", commerce.stage_customers(spark, folder))


def write_staged_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``stg_order_items`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "stg_order_items", commerce.stage_items(spark, folder))


def write_staged_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``stg_order_payments`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "stg_order_payments", commerce.stage_payments(spark, folder))


def write_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``fact_orders`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "fact_orders", commerce.fact_orders(spark, folder))


def write_anonymous_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``anonymous_orders`` into a new warehouse and return its rows."""
    return _write_and_read(spark, "anonymous_orders", commerce.anonymous_orders(spark, folder))


def write_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``mart_monthly_kpis`` into a new warehouse and return its rows in month order."""
    return _write_and_read(spark, "mart_monthly_kpis", commerce.monthly_kpis(spark, folder)).orderBy("month")


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the stored KPI mart carries the three columns that its readers need."""
    return Q.required_columns(write_monthly_kpis(spark, folder), ["on_time_pct", "month_label", "avg_delivery_days"])


def quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw tables that have rules into ``quarantine_<t>`` and ``clean_<t>``.

    Returns the quarantined rows: table_name, row_id and the rules they break.
    """
    warehouse = Warehouse(spark, new_run_folder(spark, "quarantine"))
    parts = []
    for entry in marketplace_manifest():
        rules = Q.RULE_SUITES.get(entry.table)
        if not rules:
            continue
        warehouse.replace(f"raw_{entry.table}", commerce.raw(spark, folder, entry.source))
        marked = pinned(Q.with_broken_rules(warehouse.read(f"raw_{entry.table}"), rules))
        broken = F.size("broken_rules") > 0
        warehouse.replace(f"quarantine_{entry.table}", marked.where(broken))
        warehouse.replace(f"clean_{entry.table}", marked.where(~broken).drop("broken_rules"))
        row_id = "product_id" if entry.table == "products" else "order_id"
        parts.append(warehouse.read(f"quarantine_{entry.table}")
                     .select(F.lit(entry.table).alias("table_name"), F.col(row_id).alias("row_id"), "broken_rules"))
    return reduce(DataFrame.unionByName, parts)


def profile_sources(spark: SparkSession, folder: str, log: EventLog) -> None:
    """Append a run event per source table to ``log`` with its rows and nulls per column."""
    for entry in marketplace_manifest():
        job, run = f"profile_{entry.table}", log.new_run()
        lists = [entry.dataset(log.namespace)], [f"warehouse://{log.namespace}/raw_{entry.table}"]
        log.emit(job, "START", run, *lists)
        log.flush()
        table = read_table(spark, folder, entry.source)
        counts = table.agg(F.count(F.lit(1)).alias("rowCount"), *[
            F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in table.columns]).first().asDict()
        nulls = any(n for name, n in counts.items() if name != "rowCount")
        log.emit(job, "COMPLETE", run, *lists, metrics={**counts, "hasNulls": nulls})
        log.flush()


def lineage_custom_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every metric of the source profiles, read back from the event log."""
    log = EventLog(spark, f"{new_run_folder(spark, 'profiles')}/events")
    profile_sources(spark, folder, log)
    return all_metrics(log.read(OPEN_EVENT_SCHEMA))


def _validated(spark: SparkSession, folder: str) -> LayeredRefresh:
    refresh = LayeredRefresh(spark, folder, new_run_folder(spark, "validation"))
    refresh.ingest()
    refresh.validate()
    return refresh


def quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and validate; the eleven rule results as written to the results file."""
    refresh = _validated(spark, folder)
    return read_quality_results(spark, f"{refresh.wh.root}/{RESULTS_FILE}")


def quality_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven rule results of a validation run."""
    return quality_results(spark, folder)


def quality_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rules run, passed and pass rate per table."""
    return Q.pass_rate(quality_results(spark, folder))


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    """The failed rules with table, column and rule kind."""
    return Q.failures(quality_results(spark, folder))


def quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rules run and passed, and validated tables published with rows."""
    refresh = _validated(spark, folder)
    published = sum(1 for name, n in refresh.result.written.items() if name.startswith("validated_") and n > 0)
    return Q.totals(read_quality_results(spark, f"{refresh.wh.root}/{RESULTS_FILE}"), published)


def quality_results_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the results file twice (each write replaces it) and read it back."""
    results = quality_results(spark, folder)
    path = f"{new_run_folder(spark, 'results')}/results.json"
    write_quality_results(results, path)
    write_quality_results(results, path)
    return read_quality_results(spark, path)


def source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Which table staging reads, with and without validated copies."""
    refresh = LayeredRefresh(spark, folder, new_run_folder(spark, "fallback"))
    refresh.ingest()
    parts = []

    def scenario(name: str) -> None:
        for table, stage in (("orders", M.stage_orders), ("order_payments", M.stage_payments)):
            source = refresh.pick(table)
            staged = stage(refresh.wh.read(source))
            parts.append(staged.agg(F.count(F.lit(1)).alias("staged_rows"))
                         .select(F.lit(name).alias("scenario"), F.lit(table).alias("table_name"),
                                 F.lit(source).alias("source_table"), "staged_rows"))

    scenario("raw_only")
    refresh.validate()
    scenario("with_validated")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_csv_export(spark: SparkSession, folder: str, from_label: str = EXPORT_PERIOD[0],
                   to_label: str = EXPORT_PERIOD[1]) -> DataFrame:
    """Write the mart rows of a period as one CSV file and read them back."""
    mart = build_mart(spark, folder)
    rows = mart.where(F.col("month_label").between(from_label, to_label)).orderBy("month")
    path = f"{new_run_folder(spark, 'export')}/monthly_kpis.csv"
    write_single_csv(rows, path)
    return read_csv(spark, path, schema=rows.schema).orderBy("month")


def existing_warehouse_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile a warehouse written earlier under ``root``."""
    return profile_tables(Warehouse(spark, root))



def stored_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The mart a refresh wrote under ``root``, in month order, labelled."""
    return M.kpi_table(Warehouse(spark, root).read("mart_monthly_kpis"))


def buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of buyers per state and month, and answer every period from the summaries."""
    staged = commerce.staged(spark, folder)
    fact = M.fact_orders(staged.orders, staged.customers, staged.items, staged.payments)
    return buyers_by_period(_write_and_read(spark, "mart_buyer_sketches", monthly_sketches(fact, staged.customers)))
