"""The layered refresh: ingest, validate, stage, fact, mart.

Each step reads its inputs from the warehouse (or the sources), writes one
table that replaces any earlier copy, and records START and COMPLETE or FAIL
events with row-count metrics; written counts come from an ``Observation``
on the write itself. Reading each layer back from storage cuts the lineage between steps,
so an executor lost late in the run never recomputes the whole chain.

A failed ingest is retried and then skipped; steps whose input is missing
are skipped; a failing model ends the run with a FAIL for the whole flow.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators import models as M
from mercata.operators.cleaning import coerce_timestamps, distinct_with_copies, distinct_with_few_copies, normalize_headers
from mercata.operators.quality import RESULT_SCHEMA, RULE_SUITES, evaluate_rules
from mercata.sources.csv import NULL_TOKENS, read_csv
from mercata.sources.events import EventLog
from mercata.sources.tables import SourceEntry, marketplace_manifest, table_path
from mercata.sources.warehouse import Warehouse, layer_of_table

FLOW_JOB = "full_refresh"
RESULTS_FILE = "_quality/results.json"
EVENTS_DIR = "_lineage/events"


class RefreshStopped(RuntimeError):
    """Raised to stop a refresh after a given step (used for restarts)."""


@dataclass
class IngestStatus:
    table: str
    status: str
    rows: int | None = None
    columns: int | None = None
    duplicates_removed: int | None = None


@dataclass
class RefreshResult:
    written: dict[str, int] = field(default_factory=dict)
    ingest: list[IngestStatus] = field(default_factory=list)
    results: list[tuple] = field(default_factory=list)
    fallback: dict[str, bool] = field(default_factory=dict)
    flow_status: str = "COMPLETE"

    def tables(self, spark: SparkSession) -> DataFrame:
        """One row per written table: table_name, layer, rows."""
        rows = [(name, layer_of_table(name), n) for name, n in self.written.items()]
        return spark.createDataFrame(rows, "table_name string, layer string, rows long").orderBy("table_name")


def write_quality_results(df: DataFrame, path: str) -> None:
    """Write rule results as one JSON array file, replacing the previous one.

    The results are one row per declared rule, a bounded list, so they are
    gathered into a single array document by one task.
    """
    doc = df.agg(F.to_json(F.collect_list(F.struct(*[F.col(c) for c in RESULT_SCHEMA.names]))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_quality_results(spark: SparkSession, path: str) -> DataFrame:
    """Read the results array file back with the result schema."""
    return spark.read.schema(RESULT_SCHEMA).option("multiLine", "true").json(path)


class LayeredRefresh:
    """One refresh of the warehouse under ``root`` from the sources in ``manifest``."""

    def __init__(self, spark: SparkSession, source_folder: str, root: str,
                 manifest: list[SourceEntry] | None = None, namespace: str = "mercata",
                 ingest_retries: int = 2, retry_wait_seconds: float = 0.0, processed_at=None,
                 parallel_jobs: int = 4, time_formats: list[str] | None = None,
                 null_tokens: Sequence[str] = NULL_TOKENS):
        self.spark = spark
        self.source_folder = source_folder.rstrip("/")
        self.wh = Warehouse(spark, root)
        self.manifest = manifest or marketplace_manifest()
        self.namespace = namespace
        self.events = EventLog(spark, f"{self.wh.root}/{EVENTS_DIR}", namespace)
        self.ingest_retries = ingest_retries
        self.retry_wait_seconds = retry_wait_seconds
        self.processed_at = processed_at
        self.parallel_jobs = max(1, parallel_jobs)
        self.time_formats = time_formats
        self.null_tokens = null_tokens
        self.result = RefreshResult()

    def _each(self, fn, items):
        """Run ``fn`` over independent ``items`` as concurrent Spark jobs, in order."""
        if self.parallel_jobs == 1:
            return [fn(x) for x in items]
        with ThreadPoolExecutor(max_workers=self.parallel_jobs) as pool:
            return list(pool.map(fn, items))

    # ------------------------------------------------------------ naming

    def ds(self, table: str) -> str:
        return f"warehouse://{self.namespace}/{table}"

    def source_ds(self, entry: SourceEntry) -> str:
        return entry.dataset(self.namespace)

    # ------------------------------------------------------------ ingest

    def read_source(self, entry: SourceEntry) -> DataFrame:
        path = table_path(self.source_folder, entry.source, entry.fmt)
        if entry.fmt == "csv":
            return read_csv(self.spark, path, null_tokens=self.null_tokens)
        return self.spark.read.format(entry.fmt).load(path)

    def ingest_one(self, entry: SourceEntry) -> IngestStatus:
        """Source to ``raw_<t>``: headers normalised, repeats removed, times coerced."""
        job, out = f"ingest_{entry.table}", f"raw_{entry.table}"
        run = self.events.new_run()
        self.events.emit(job, "START", run, [self.source_ds(entry)], [self.ds(out)])
        error = None
        for attempt in range(self.ingest_retries + 1):
            try:
                src = normalize_headers(self.read_source(entry))
                # Both counts are observed in the final stage of the write, so
                # a repeated map stage cannot count rows twice.
                # Text costs more to read again than to shuffle.
                different = distinct_with_copies if entry.fmt == "csv" else distinct_with_few_copies
                distinct = different(src, "_copies")
                kept, read = self.wh.replace_counted(out, coerce_timestamps(distinct, self.time_formats), "_copies")
                status = IngestStatus(entry.table, "loaded", kept, len(src.columns), read - kept)
                self.result.written[out] = kept
                self.events.emit(job, "COMPLETE", run, [self.source_ds(entry)], [self.ds(out)],
                                 metrics={"rowCount": kept, "cols": status.columns,
                                          "dupRemov": status.duplicates_removed, "status": "loaded"})
                return status
            except Exception as exc:  # a missing or unreadable source is retried, then skipped
                error = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
                if attempt < self.ingest_retries and self.retry_wait_seconds:
                    time.sleep(self.retry_wait_seconds)
        self.events.emit(job, "FAIL", run, [self.source_ds(entry)], [self.ds(out)], error=error)
        return IngestStatus(entry.table, "missing")

    def ingest(self) -> list[IngestStatus]:
        statuses = self._each(self.ingest_one, self.manifest)
        self.result.ingest = statuses
        self.events.flush()
        return statuses

    # ------------------------------------------------------------ validate

    def validate_one(self, table: str) -> None:
        """Check ``raw_<t>`` against its suite and publish an unfiltered copy."""
        job, src, out = f"validate_{table}", f"raw_{table}", f"validated_{table}"
        if src not in self.result.written:
            return
        run = self.events.new_run()
        self.events.emit(job, "START", run, [self.ds(src)], [self.ds(out)])
        raw = self.wh.read(src)
        suite = RULE_SUITES.get(table, [])
        fallback = False
        results: list[tuple] = []
        try:
            if suite:
                results = [tuple(r) for r in evaluate_rules(raw, suite).collect()]
        except Exception:  # the copy is still published, flagged as a fallback
            fallback = True
        try:
            rows = self.wh.replace(out, raw)
        except Exception as exc:
            self.events.emit(job, "FAIL", run, [self.ds(src)], [self.ds(out)], error=str(exc).splitlines()[0])
            return
        self.result.written[out] = rows
        self.result.results.extend(results)
        self.result.fallback[table] = fallback
        passed = sum(1 for r in results if r[3])
        self.events.emit(job, "COMPLETE", run, [self.ds(src)], [self.ds(out)],
                         metrics={"rowCount": rows, "geTotal": len(results), "gePassaram": passed,
                                  "fallback": fallback, "status": "fallback" if fallback else "checked"})

    def validate(self) -> DataFrame:
        self._each(self.validate_one, [e.table for e in self.manifest])
        order = {e.table: i for i, e in enumerate(self.manifest)}
        self.result.results.sort(key=lambda r: order.get(r[0], len(order)))
        results = self.spark.createDataFrame(self.result.results, RESULT_SCHEMA)
        write_quality_results(results, f"{self.wh.root}/{RESULTS_FILE}")
        self.events.flush()
        return results

    # ------------------------------------------------------------ models

    def model(self, name: str, inputs: list[str], build) -> None:
        """Run one model: read its inputs, write ``name``; skip if this run wrote no such input.

        Tables of an earlier run are never read, so nothing new is built from
        old rows when a source is missing.
        """
        if not all(i in self.result.written for i in inputs):
            return
        run = self.events.new_run()
        self.events.emit(name, "START", run, [self.ds(i) for i in inputs], [self.ds(name)])
        try:
            rows = self.wh.replace(name, build(*[self.wh.read(i) for i in inputs]))
        except Exception as exc:
            self.events.emit(name, "FAIL", run, [self.ds(i) for i in inputs], [self.ds(name)],
                             error=f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
            raise
        self.result.written[name] = rows
        self.events.emit(name, "COMPLETE", run, [self.ds(i) for i in inputs], [self.ds(name)],
                         metrics={"rowCount": rows, "status": "built"})

    def pick(self, table: str) -> str:
        """``validated_<t>`` when this run published it, else ``raw_<t>``."""
        validated = f"validated_{table}"
        return validated if validated in self.result.written else f"raw_{table}"

    def models(self) -> None:
        staging = [("stg_orders", [self.pick("orders")], M.stage_orders),
                   ("stg_customers", ["raw_customers"], M.stage_customers),
                   ("stg_order_items", ["raw_order_items"], M.stage_items),
                   ("stg_order_payments", [self.pick("order_payments")], M.stage_payments)]
        self._each(lambda step: self.model(*step), staging)
        self.model("fact_orders", ["stg_orders", "stg_customers", "stg_order_items", "stg_order_payments"],
                   lambda o, c, i, p: M.fact_orders(o, c, i, p, self.processed_at))
        self.model("mart_monthly_kpis", ["fact_orders"], M.monthly_kpis)
        self.events.flush()

    # ------------------------------------------------------------ whole flow

    def run(self, stop_after: str | None = None) -> RefreshResult:
        """Run every step; ``stop_after`` ('ingest', 'validate') stops early with a FAIL."""
        run = self.events.new_run()
        flow_in = [f"file://{self.namespace}/in/*"]
        flow_out = [self.ds("mart_monthly_kpis")]
        self.events.emit(FLOW_JOB, "START", run, flow_in, flow_out)
        try:
            self.ingest()
            if stop_after == "ingest":
                raise RefreshStopped("stopped after ingest")
            self.validate()
            if stop_after == "validate":
                raise RefreshStopped("stopped after validate")
            self.models()
        except BaseException as exc:
            self.result.flow_status = "FAIL"
            self.events.emit(FLOW_JOB, "FAIL", run, flow_in, flow_out,
                             error=f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}")
            self.events.flush()
            raise
        self.events.emit(FLOW_JOB, "COMPLETE", run, flow_in, flow_out, metrics={"status": "complete"})
        self.events.flush()
        return self.result


# ---------------------------------------------------------------- reports over a refreshed warehouse


def table_profile(wh: Warehouse) -> DataFrame:
    """Layer, rows and columns of every warehouse table, plus the table count.

    The counts of all tables are computed by one job (a union of per-table
    aggregates over the stored Parquet files).
    """
    names = wh.tables()
    parts = []
    for name in names:
        df = wh.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), F.lit(layer_of_table(name)).alias("layer"),
                             "rows", F.lit(len(df.columns)).cast("long").alias("columns")))
    if not parts:
        return wh.spark.createDataFrame([], "table_name string, layer string, rows long, columns long, "
                                            "table_count long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("table_count", F.lit(len(names)).cast("long")).orderBy("table_name")


def ingest_report(spark: SparkSession, statuses: list[IngestStatus]) -> DataFrame:
    """One row per manifest entry: table_name, status, rows, columns, duplicates_removed."""
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("status", T.StringType()),
                           T.StructField("rows", T.LongType()), T.StructField("columns", T.LongType()),
                           T.StructField("duplicates_removed", T.LongType())])
    return spark.createDataFrame([(s.table, s.status, s.rows, s.columns, s.duplicates_removed)
                                  for s in statuses], schema)
