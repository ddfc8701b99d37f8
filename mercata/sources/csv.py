"""CSV sources and sinks.

Reading keeps quoted newlines and doubled quotes inside a field, turns the
usual null tokens into nulls, and then infers column types in one aggregate
pass over the text (whole-file inference, as a spreadsheet export expects).
Id columns always stay text so leading zeros and hex ids survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.operators.cleaning import normalize_header

# Field texts that mean "no value" in the source exports.
NULL_TOKENS = ["", "NA", "NULL", "NaN"]

# Field texts that spreadsheets and data-frame libraries write for "no value".
COMMON_NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_LONG = r"^[+-]?\d{1,18}$"
_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_BOOLEAN = r"^(true|false|TRUE|FALSE|True|False)$"
# Whole numbers that a double would round; a column with one outside the long range stays text.
_TOO_LONG = r"^[+-]?\d{16,}$"


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True,
                  null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Every column as text, header from the first row, null tokens as null.

    ``multiline`` parses quoted newlines; such files cannot be split across
    tasks, so turn it off for large single-line exports.
    """
    df = (spark.read.option("header", "true").option("multiLine", str(multiline).lower())
          .option("escape", '"').option("inferSchema", "false").csv(path))
    return df.select(*[F.when(F.col(f"`{c}`").isin(list(null_tokens)), None)
                       .otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def is_id_column(name: str) -> bool:
    n = name.strip().lower()
    return n == "id" or n.endswith("_id") or n.endswith(" id")


def infer_types(df: DataFrame) -> dict[str, T.DataType]:
    """Narrowest of boolean, long, double and string that holds every non-null value.

    One aggregate over all columns; id columns are text whatever they hold.
    """
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        checks.append(F.count_if(col.isNotNull() & ~col.rlike(_LONG)).alias(f"{c}__notlong"))
        checks.append(F.count_if(~col.rlike(_DOUBLE) | col.rlike(_TOO_LONG)).alias(f"{c}__notdouble"))
        checks.append(F.count_if(~col.rlike(_BOOLEAN)).alias(f"{c}__notboolean"))
        checks.append(F.count(col).alias(f"{c}__n"))
    row = df.agg(*checks).first()
    types: dict[str, T.DataType] = {}
    for c in df.columns:
        if is_id_column(c) or row[f"{c}__n"] == 0:
            types[c] = T.StringType()
        elif row[f"{c}__notboolean"] == 0:
            types[c] = T.BooleanType()
        elif row[f"{c}__notlong"] == 0:
            types[c] = T.LongType()
        elif row[f"{c}__notdouble"] == 0:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def apply_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True, null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Read a CSV export; types from ``schema`` when given, else inferred.

    Fields equal to one of ``null_tokens`` are null.
    """
    text = read_csv_text(spark, path, multiline, null_tokens)
    if schema is not None:
        return text.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return apply_types(text, infer_types(text))


def write_csv(df: DataFrame, path: str, rows_per_file: int = 250_000) -> None:
    """Write ``df`` as a folder of CSV files, each with a header row.

    Nulls become empty fields; quotes inside text are doubled. A file whose
    fields may hold line breaks is read by one task, so no file gets more than
    ``rows_per_file`` rows and a table of any size is read by many tasks.
    """
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("nullValue", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("maxRecordsPerFile", rows_per_file).csv(path))


def write_single_csv(df: DataFrame, path: str) -> None:
    """Like :func:`write_csv`, as one file (one part in ``path``).

    Use it for small reports only: the single file is written by one task.
    """
    write_csv(df.coalesce(1), path, rows_per_file=0)


def header_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Raw and normalised header names of each CSV file, by column position.

    ``paths`` maps a table name to its CSV path. Only header rows are read.
    """
    rows = []
    for table, path in paths.items():
        names = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).columns
        rows.extend((table, i + 1, raw, normalize_header(raw)) for i, raw in enumerate(names))
    return spark.createDataFrame(rows, "table_name string, position long, raw_name string, normalized_name string")


def schema_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Inferred type of every column of each CSV file (one aggregate pass per file)."""
    rows = []
    for table, path in paths.items():
        text = read_csv_text(spark, path)
        for i, (name, dtype) in enumerate(infer_types(text).items()):
            rows.append((table, i + 1, normalize_header(name), dtype.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position long, column_name string, inferred_type string")
