"""The warehouse: named Parquet tables under one root folder, kept in versions.

A write puts its rows into a new folder. Only when all are there does one small
record file name the folders that make up the table from now on. Readers follow
the newest record, so a write that fails leaves the old rows in place, and a
table can be read while its next version is written. One job at a time may
write a table.

Row counts come from an ``Observation`` on the write itself, so no second scan
is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("landed", "raw", "quarantine", "clean", "validated", "stg", "fact", "mart")
BUCKET = "table_bucket"


def layer_of_table(name: str) -> str | None:
    """Layer of a warehouse table from its name prefix."""
    for layer in LAYERS:
        if name.startswith(layer + "_"):
            return layer
    return None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it is missing."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


@dataclass(frozen=True)
class TableVersion:
    """What a record file says: the table's schema and the folders, relative to the table, that hold its rows.

    A bucketed table has a folder for each bucket of ``bucket_key`` that has rows.
    ``deliveries`` names what was appended, so that nothing is appended twice.
    """

    schema: dict
    folders: list[str]
    bucket_key: str | None = None
    buckets: int = 0
    deliveries: list[str] = field(default_factory=list)

    def folders_of(self, buckets: Collection[int] | None) -> list[str]:
        if buckets is None:
            return self.folders
        return [f for f in self.folders if int(f.rpartition("=")[2]) in buckets]


class Warehouse:
    """Parquet tables ``<root>/<name>`` whose writes take effect as a whole or not at all."""

    # Folders and records written by this process; nothing else is ever removed.
    _own: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ reading

    def exists(self, name: str) -> bool:
        return bool(self._records(name))

    def read(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """The table's present rows, or those of some ``buckets`` only."""
        version = self.version(name)
        schema = T.StructType.fromJson(version.schema)
        folders = [f"{self.root}/{name}/{f}" for f in version.folders_of(buckets)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def read_first(self, *names: str) -> tuple[str, DataFrame]:
        """The first of ``names`` that exists, with its rows."""
        for name in names:
            if self.exists(name):
                return name, self.read(name)
        raise FileNotFoundError(f"none of {names} exists under {self.root}")

    def version(self, name: str) -> TableVersion:
        """The newest record of a table."""
        records = self._records(name)
        if not records:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return self._record(name, records[-1])

    def tables(self) -> list[str]:
        """Names of the tables under the root, sorted."""
        return [name for name in self._names("") if layer_of_table(name) and self.exists(name)]

    # ------------------------------------------------------------ writing

    def replace(self, name: str, df: DataFrame) -> int:
        """Make ``df`` the rows of table ``name``; returns rows written. A bucketed table stays one."""
        if self.exists(name) and (present := self.version(name)).bucket_key:
            return self._write_buckets(name, df, present, None)
        return self._write(name, df, [])["rows"]

    def replace_counted(self, name: str, df: DataFrame, copies: str) -> tuple[int, int]:
        """Like :meth:`replace`, for rows that stand for ``copies`` source rows each.

        Leaves out that column; returns rows written and source rows.
        """
        counts = self._write(name, df, [], F.coalesce(F.sum(copies), F.lit(0)).alias("read"), leave_out=copies)
        return counts["rows"], counts["read"]

    def append(self, name: str, df: DataFrame, delivery: str | None = None) -> int:
        """Add rows to a table, which need not exist; returns rows added.

        A ``delivery`` that was added before, as when a job is repeated after a
        failure, adds nothing.
        """
        present = self.version(name) if self.exists(name) else TableVersion({}, [])
        if delivery is not None and delivery in present.deliveries:
            return 0
        deliveries = present.deliveries + ([] if delivery is None else [delivery])
        return self._write(name, df, present.folders, deliveries=deliveries)["rows"]

    def rearrange(self, name: str, df: DataFrame, part: str) -> int:
        """Store the rows of a table anew, one file for each value of the number ``part``, which is left out."""
        folders, rows = self._parts(name, df.withColumnRenamed(part, BUCKET))
        schema = df.drop(part).schema.jsonValue()
        self._switch(name, TableVersion(schema, folders, deliveries=self.version(name).deliveries))
        return rows

    def create_bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> int:
        """Like :meth:`replace`, with the rows dealt into ``buckets`` by a hash of ``key``."""
        return self._write_buckets(name, df, TableVersion({}, [], key, buckets), None)

    def replace_buckets(self, name: str, df: DataFrame, buckets: Collection[int]) -> int:
        """Make ``df`` the rows of some buckets of a bucketed table; the others are not touched."""
        return self._write_buckets(name, df, self.version(name), buckets)

    def bucket_of(self, name: str) -> Column:
        """The bucket of a row by the key that a bucketed table has."""
        return _bucket(self.version(name))

    def _write(self, name: str, df: DataFrame, earlier: list[str], *counts: Column, leave_out: str | None = None,
               deliveries: Sequence[str] = ()) -> dict:
        observed = Observation(f"write_{name}")
        rows = df.observe(observed, F.count(F.lit(1)).alias("rows"), *counts)
        rows = rows.drop(leave_out) if leave_out else rows
        folder = self._data(name, rows, None)
        self._switch(name, TableVersion(rows.schema.jsonValue(), [*earlier, folder], deliveries=list(deliveries)))
        return {key: int(value) for key, value in observed.get.items()}

    def _write_buckets(self, name: str, df: DataFrame, version: TableVersion, buckets: Collection[int] | None) -> int:
        written, rows = self._parts(name, df.withColumn(BUCKET, _bucket(version)))
        replaced = set(version.folders_of(buckets))
        kept = [f for f in version.folders if f not in replaced]
        self._switch(name, TableVersion(df.schema.jsonValue(), kept + written, version.bucket_key, version.buckets))
        return rows

    def _parts(self, name: str, dealt: DataFrame) -> tuple[list[str], int]:
        """Write a folder for each value of ``BUCKET``; returns the folders and the number of rows."""
        observed = Observation(f"write_{name}")
        counted = dealt.repartition(BUCKET).observe(observed, F.count(F.lit(1)).alias("rows"))
        folder = self._data(name, counted, BUCKET)
        parts = [part for part in self._names(f"{name}/{folder}") if part.startswith(f"{BUCKET}=")]
        return [f"{folder}/{part}" for part in parts], int(observed.get["rows"])

    def _data(self, name: str, rows: DataFrame, split_by: str | None) -> str:
        """Write rows to a new folder, which is removed again if that fails."""
        folder = f"rows-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{folder}"
        self._own.add(path)
        try:
            writer = rows.write.partitionBy(split_by) if split_by else rows.write
            # Ids are long random hex text, which only an entropy coder makes smaller.
            writer.option("compression", "zstd").parquet(path)
        except BaseException:
            self._remove(path)
            raise
        return folder

    def _switch(self, name: str, version: TableVersion) -> None:
        """Write the record that makes ``version`` the present one; the rename is what counts."""
        records = self._records(name)
        number = int(records[-1].split("-")[1]) + 1 if records else 1
        path = f"{self.root}/{name}/version-{number:08d}"
        self._own.add(path)
        draft, final = self._path(f"{self.root}/{name}/.draft-{uuid.uuid4().hex[:12]}"), self._path(path)
        fs = self._files(final)
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
        stream.close()
        if not fs.rename(draft, final):
            raise OSError(f"could not write {path}")

    # ------------------------------------------------------------ old versions

    def superseded(self, name: str) -> list[str]:
        """Paths of old records, and of rows that the newest version no longer has."""
        old = self._records(name)[:-1]
        present = set(self.version(name).folders)
        gone = {f for record in old for f in self._record(name, record).folders} - present
        return [f"{self.root}/{name}/{part}" for part in (*sorted(gone), *old)]

    def drop_superseded(self, name: str) -> list[str]:
        """Remove old versions that this process wrote; returns the paths it left to their owner."""
        own, left = tuple(self._own), []
        for path in self.superseded(name):
            if any(path == mine or path.startswith(mine + "/") for mine in own):
                self._remove(path)
            else:
                left.append(path)
        return left

    # ------------------------------------------------------------ files

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path):
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        return child_names(self.spark, f"{self.root}/{folder}".rstrip("/"))

    def _records(self, name: str) -> list[str]:
        return [part for part in self._names(name) if part.startswith("version-")]

    def _record(self, name: str, record: str) -> TableVersion:
        place = self._path(f"{self.root}/{name}/{record}")
        stream = self._files(place).open(place)
        try:
            return TableVersion(**json.loads(bytes(stream.readAllBytes()).decode()))
        finally:
            stream.close()

    def _remove(self, path: str) -> None:
        place = self._path(path)
        self._files(place).delete(place, True)


def _bucket(version: TableVersion) -> Column:
    return F.pmod(F.xxhash64(version.bucket_key), F.lit(version.buckets)).cast("int")
