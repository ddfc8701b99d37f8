"""Lineage run events: schema, the append-only event table, and event scans.

Events follow the run-event envelope (type, time, run, job, inputs, outputs).
The event table is JSON Lines appended per batch of events; a scan reads it,
or a folder of one-object-per-file documents, with the schema given
explicitly so no inference pass runs and malformed files are skipped.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import threading
import uuid
from collections.abc import Iterator
from decimal import Decimal

from pyarrow.fs import FileSelector, FileType, LocalFileSystem
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DATASET = T.StructType([T.StructField("namespace", T.StringType()), T.StructField("name", T.StringType())])

METRICS = T.StructType([T.StructField(n, T.StringType()) for n in
                        ("rowCount", "cols", "dupRemov", "geTotal", "gePassaram", "fallback", "status")])


def event_schema(metrics: T.DataType) -> T.StructType:
    """Schema of a run event whose quality metrics have the type ``metrics``."""
    return T.StructType([
        T.StructField("eventType", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("run", T.StructType([
            T.StructField("runId", T.StringType()),
            T.StructField("facets", T.StructType([
                T.StructField("dataQualityMetrics", metrics),
                T.StructField("errorMessage", T.StructType([T.StructField("message", T.StringType())])),
            ])),
        ])),
        T.StructField("job", DATASET),
        T.StructField("inputs", T.ArrayType(DATASET)),
        T.StructField("outputs", T.ArrayType(DATASET)),
        T.StructField("producer", T.StringType()),
        T.StructField("schemaURL", T.StringType()),
    ])


EVENT_SCHEMA = event_schema(METRICS)
# The same events with every metric they carry, by name.
OPEN_EVENT_SCHEMA = event_schema(T.MapType(T.StringType(), T.StringType()))

PRODUCER = "mercata/refresh"
SCHEMA_URL = "https://openlineage.io/spec/1-0-5/OpenLineage.json#/definitions/RunEvent"


def metric_text(value: object) -> str:
    """A metric as text: numbers in plain digits, booleans as true or false."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, float) and math.isfinite(value):
        return format(Decimal(repr(value)), "f")
    return str(value)


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies in a file system that tasks can open without Spark."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Absolute paths of the local files and folders that ``pattern`` names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [entry.getPath().toUri().getPath() for entry in found or []]


def _listed(path: str) -> list[str]:
    """What is in the folder ``path``, but for hidden entries; a file is listed as itself."""
    files = LocalFileSystem()
    if files.get_file_info(path).type == FileType.File:
        return [path]
    return [entry.path for entry in files.get_file_info(FileSelector(path)) if not entry.base_name.startswith(("_", "."))]


def _document_texts(path: str) -> Iterator[str]:
    """The text of the file ``path``, or of every file below the folder ``path``."""
    for place in _listed(path):
        if place != path:
            yield from _document_texts(place)
            continue
        with LocalFileSystem().open_input_stream(place) as document:
            content = document.read()
        try:
            yield content.decode(json.detect_encoding(content))
        except UnicodeDecodeError:
            continue


def local_documents(spark: SparkSession, paths: list[str]) -> RDD:
    """Texts of the local files ``paths`` and of all files below the local folders among them.

    Tasks list and open the files themselves. Spark's own reader keeps a list
    of all files in one place and takes milliseconds to open each, which for
    millions of small documents is far more than reading them.
    """
    context = spark.sparkContext
    return (context.parallelize(paths, min(len(paths), context.defaultParallelism)).flatMap(_listed)
            .repartition(4 * context.defaultParallelism).flatMap(_document_texts))


def read_events(spark: SparkSession, path: str, one_object_per_file: bool = False,
                schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Read events with the explicit schema; unreadable records are dropped.

    ``one_object_per_file`` reads pretty-printed documents (one event per
    file, whole-file parsing) from ``path`` and the folders below it; otherwise
    the path holds JSON Lines, which splits freely across tasks.
    """
    reader = spark.read.schema(schema).option("mode", "DROPMALFORMED")
    if one_object_per_file and is_local(spark, path) and (paths := _matches(spark, path)):
        return reader.json(local_documents(spark, paths))
    if one_object_per_file:
        reader = reader.option("multiLine", "true").option("recursiveFileLookup", "true")
    return reader.json(path)


class EventLog:
    """Buffers run events and appends them to the event table as JSON Lines.

    Events are flushed at every step boundary and on failure, so a stopped
    run still leaves its START and FAIL events behind. No listener is needed:
    the table is the destination.
    """

    def __init__(self, spark: SparkSession, path: str, namespace: str = "mercata"):
        self.spark = spark
        self.path = path
        self.namespace = namespace
        self._rows: list[str] = []
        self._last = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        self._lock = threading.Lock()

    def new_run(self) -> str:
        return str(uuid.uuid4())

    def _now(self) -> str:
        now = dt.datetime.now(dt.timezone.utc)
        if now <= self._last:
            now = self._last + dt.timedelta(microseconds=1)
        self._last = now
        return now.isoformat()

    def emit(self, job: str, event_type: str, run_id: str, inputs: list[str], outputs: list[str],
             metrics: dict | None = None, error: str | None = None) -> None:
        """Buffer one event. ``metrics`` may have any names; those without a value are left out."""
        run: dict = {"runId": run_id}
        facets = {}
        if metrics is not None:
            facets["dataQualityMetrics"] = {k: metric_text(v) for k, v in metrics.items() if v is not None}
        if error is not None:
            facets["errorMessage"] = {"message": error}
        if facets:
            run["facets"] = facets
        ns = self.namespace
        with self._lock:
            self._rows.append(json.dumps({
                "eventType": event_type, "eventTime": self._now(), "run": run, "job": {"namespace": ns, "name": job},
                "inputs": [{"namespace": ns, "name": d} for d in inputs],
                "outputs": [{"namespace": ns, "name": d} for d in outputs],
                "producer": PRODUCER, "schemaURL": SCHEMA_URL}))

    def flush(self) -> None:
        with self._lock:
            rows, self._rows = self._rows, []
        if not rows:
            return
        lines = self.spark.createDataFrame([(row,) for row in rows], "value string")
        lines.coalesce(1).write.mode("append").text(self.path)

    def read(self, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
        return read_events(self.spark, self.path, schema=schema)
