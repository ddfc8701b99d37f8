"""Readers and rules on small made-up files and frames with awkward content."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from pyspark.sql import types as T

from mercata.operators import quality as Q
from mercata.operators.cleaning import coerce_timestamps, normalize_headers
from mercata.sources.csv import infer_types, read_csv, read_csv_text, write_csv
from mercata.sources.events import read_events

# Made-up export: a quoted newline, a doubled quote, NA and empty fields, a
# padded header, and a column whose name contains "date" but holds no times.
CSV_TEXT = (
    'id, Ship Date ,comment,score,updated_by\n'
    '007,2024-01-02 10:00:00,"line one\nline two",5,ana\n'
    '008,NA,"she said ""hi""",NA,bob\n'
    '009,2024-02-30 10:00:00,,3.5,\n'
)


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_reader_keeps_quoted_text_and_nulls(spark):
    df = read_csv(spark, _write(CSV_TEXT, "export.csv"))
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == ["007", "008", "009"]
    assert rows[0]["comment"] == "line one\nline two"
    assert rows[1]["comment"] == 'she said "hi"'
    assert rows[1][" Ship Date "] is None and rows[1]["score"] is None
    assert rows[2]["comment"] is None
    types = infer_types(read_csv_text(spark, _write(CSV_TEXT, "export.csv")))
    assert types["id"] == T.StringType() and types["score"] == T.DoubleType()


def test_headers_and_time_coercion_follow_names(spark):
    raw = normalize_headers(read_csv(spark, _write(CSV_TEXT, "export.csv")))
    assert raw.columns == ["id", "ship_date", "comment", "score", "updated_by"]
    coerced = coerce_timestamps(raw)
    assert dict(coerced.dtypes)["ship_date"] == "timestamp_ntz"
    assert dict(coerced.dtypes)["updated_by"] == "timestamp_ntz"
    rows = sorted(coerced.collect(), key=lambda r: r["id"])
    assert rows[0]["ship_date"].isoformat() == "2024-01-02T10:00:00"
    assert rows[2]["ship_date"] is None
    assert all(r["updated_by"] is None for r in rows)


def test_event_documents_skip_malformed_files(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    # Made-up events: one complete, one with no inputs key at all, then junk.
    good = {"eventType": "COMPLETE", "eventTime": "2024-01-01T00:00:00Z", "run": {"runId": "r1"},
            "job": {"namespace": "ns", "name": "j"}, "inputs": [{"namespace": "ns", "name": "a"}],
            "outputs": [{"namespace": "ns", "name": "b"}]}
    partial = {"eventType": "START", "run": {"runId": "r2"}, "job": {"namespace": "ns", "name": "k"},
               "outputs": []}
    for i, doc in enumerate([good, partial]):
        with open(os.path.join(folder, f"e{i}.json"), "w") as fh:
            json.dump(doc, fh, indent=2)
    with open(os.path.join(folder, "bad.json"), "w") as fh:
        fh.write('{"eventType": "COMPLETE", ')
    rows = sorted(read_events(spark, folder, one_object_per_file=True).collect(), key=lambda r: r["run"]["runId"])
    assert [r["run"]["runId"] for r in rows] == ["r1", "r2"]
    assert rows[1]["inputs"] is None and rows[1]["eventTime"] is None


def test_event_documents_are_found_in_folders_of_any_depth(spark, tmp_path):
    # Made-up events: one a file, two in one file, one compressed, then bytes that are no text and a hidden file.
    def event(run):
        return json.dumps({"eventType": "COMPLETE", "run": {"runId": run}}, indent=2).encode()

    deep = tmp_path / "a" / "b c"
    deep.mkdir(parents=True)
    (tmp_path / "top.json").write_bytes(event("é1"))
    (tmp_path / "a" / "two.json").write_bytes(b"[" + event("2") + b"," + event("3") + b"]")
    (deep / "packed.json.gz").write_bytes(gzip.compress(event("4")))
    (deep / "noise.json").write_bytes(b'{"eventType": "\xff\xfe"}')
    (deep / "_hidden.json").write_bytes(event("5"))
    for path in (str(tmp_path), f"file://{tmp_path}", f"{tmp_path}/*"):
        rows = read_events(spark, path, one_object_per_file=True).collect()
        assert sorted(r["run"]["runId"] for r in rows) == ["2", "3", "4", "é1"]


def test_rules_on_empty_null_missing_and_bounds(spark):
    empty = spark.createDataFrame([], "v double, s string")
    rules = [Q.Rule("t", "v", "not_null"), Q.Rule("t", "v", "between", low=1, high=2),
             Q.Rule("t", "s", "unique"), Q.Rule("t", "s", "in_set", values=("a",))]
    assert all(r["passed"] and r["evaluated"] == 0 for r in Q.evaluate_rules(empty, rules).collect())

    nulls = spark.createDataFrame([(None, None), (None, None)], "v double, s string")
    got = {(r["column_name"], r["rule"]): (r["evaluated"], r["unexpected"], r["passed"])
           for r in Q.evaluate_rules(nulls, rules).collect()}
    assert got[("v", "not_null")] == (2, 2, False)
    assert got[("v", "between")] == (0, 0, True)
    assert got[("s", "unique")] == (0, 0, True)

    bounds = spark.createDataFrame([(1.0,), (2.0,), (0.99,), (float("nan"),)], "v double")
    row = Q.evaluate_rules(bounds, [Q.Rule("t", "v", "between", low=1, high=2)]).first()
    assert (row["evaluated"], row["unexpected"]) == (4, 2)

    missing = Q.evaluate_rules(bounds, [Q.Rule("t", "absent", "not_null")]).first()
    assert missing["passed"] is False


def test_trend_zero_fills_nulls_and_skips_missing_months(spark):
    import datetime as dt

    from mercata.operators.analytics import linear_trend

    series = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0), (dt.date(2024, 2, 1), None), (dt.date(2024, 4, 1), 5.0)],
        "month date, value double")
    rows = sorted(linear_trend(series).collect(), key=lambda r: r["month"])
    assert [r["position"] for r in rows] == [0, 1, 2]
    assert [r["value"] for r in rows] == [1.0, 0.0, 5.0]
    # Least squares through (0, 1), (1, 0), (2, 5): slope 2, intercept 0.
    assert [round(r["trend"], 9) for r in rows] == [0.0, 2.0, 4.0]


def test_command_line_lists_every_report():
    from mercata.__main__ import reports

    names = set(reports())
    assert {"monthly_kpis", "payment_box", "lineage_edges", "rule_unique", "layered_refresh"} <= names
    assert "events" not in names and "staged" not in names


def test_extra_time_formats_are_opt_in(spark):
    df = spark.createDataFrame([("31/12/2022 10:00",), ("2022-12-31 10:00:00",), ("junk",)], "ship_date string")
    default = [r[0] for r in coerce_timestamps(df).collect()]
    assert default[0] is None and default[1].isoformat() == "2022-12-31T10:00:00" and default[2] is None
    extra = [r[0] for r in coerce_timestamps(df, formats=["dd/MM/yyyy HH:mm"]).collect()]
    assert [v.isoformat() if v else None for v in extra] == ["2022-12-31T10:00:00", "2022-12-31T10:00:00", None]


def test_long_whole_numbers_keep_every_digit(spark, tmp_path):
    """Made-up codes of 19 digits that a double could not tell apart."""
    from mercata.sources.csv import read_csv

    path = tmp_path / "codes.csv"
    path.write_text("code,amount,size\n1234567890123456781,1.5,123456789012345678\n1234567890123456782,-,7\n")
    df = read_csv(spark, str(path), null_tokens=["-"])
    assert [tuple(r) for r in df.orderBy("code").collect()] == [
        ("1234567890123456781", 1.5, 123456789012345678), ("1234567890123456782", None, 7)]


def test_tables_are_written_as_several_files_and_keep_line_breaks(spark, tmp_path):
    rows = [(f"id{n}", f'line {n}\n"quoted", next') for n in range(7)]
    path = str(tmp_path / "reviews.csv")
    write_csv(spark.createDataFrame(rows, "review_id string, message string").coalesce(1), path, rows_per_file=2)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 4
    assert sorted(tuple(r) for r in read_csv(spark, path).collect()) == rows
