"""The layered refresh and the jobs built on it, on the smallest tables."""

from __future__ import annotations

import os

import pytest
from compare import diff_rows
from pyspark.sql import functions as F

from mercata.plans import commerce, warehouse_jobs
from mercata.plans.refresh import LayeredRefresh
from mercata.session import new_run_folder
from mercata.sources.tables import SourceEntry, marketplace_manifest

ALL_TABLES = 24


@pytest.fixture(scope="module")
def refresh(spark, tiny):
    return warehouse_jobs.run_refresh(spark, tiny)


def test_every_layer_is_written_with_its_row_count(spark, tiny, refresh):
    tables = {r["table_name"]: (r["layer"], r["rows"]) for r in refresh.result.tables(spark).collect()}
    assert len(tables) == ALL_TABLES
    assert tables["fact_orders"][1] == commerce.stage_orders(spark, tiny).count()
    assert tables["mart_monthly_kpis"][1] == commerce.monthly_kpis(spark, tiny).count()
    for name, (layer, rows) in tables.items():
        assert name.startswith(layer + "_")
        assert refresh.wh.read(name).count() == rows
    assert tables["validated_orders"] == ("validated", tables["raw_orders"][1])


def test_mart_in_the_warehouse_equals_the_direct_job(spark, tiny, refresh):
    stored = warehouse_jobs.stored_kpis(spark, refresh.wh.root)
    unlabeled = refresh.wh.read("mart_monthly_kpis").drop("month_label")
    from mercata.operators.models import kpi_table

    assert kpi_table(unlabeled).columns == stored.columns
    direct = commerce.monthly_kpis(spark, tiny)
    assert not diff_rows([tuple(r) for r in stored.collect()], [tuple(r) for r in direct.collect()])


def test_events_of_one_run(spark, refresh):
    events = refresh.events.read()
    assert events.count() == 50
    assert events.select("job.name").distinct().count() == 25
    pairs = events.groupBy("run.runId").agg(F.collect_set("eventType").alias("types")).collect()
    assert all(sorted(p["types"]) == ["COMPLETE", "START"] for p in pairs)
    from mercata.operators import lineage as L

    assert L.edges(events).agg(F.sum("occurrences")).first()[0] == 28
    flow = events.where("job.name = 'full_refresh'").orderBy("eventTime").collect()
    times = [r["eventTime"] for r in events.orderBy("eventTime").collect()]
    assert flow[0]["eventTime"] == times[0] and flow[-1]["eventTime"] == times[-1]


def test_flow_complete_carries_no_row_count(spark, tiny):
    rows = warehouse_jobs.lineage_emit(spark, tiny).collect()
    by_key = {(r["job_name"], r["event_type"]): r for r in rows}
    assert by_key[("full_refresh", "COMPLETE")]["row_count"] is None
    assert by_key[("full_refresh", "START")]["inputs"] == ["*"]
    assert by_key[("ingest_orders", "COMPLETE")]["inputs"] == ["orders.csv"]
    assert by_key[("fact_orders", "COMPLETE")]["inputs"] == [
        "stg_orders", "stg_customers", "stg_order_items", "stg_order_payments"]
    assert by_key[("stg_orders", "START")]["inputs"] == ["validated_orders"]
    assert by_key[("mart_monthly_kpis", "COMPLETE")]["row_count"] > 0


def test_restart_reaches_the_same_state(spark, tiny, refresh):
    restarted = warehouse_jobs.refresh_restart(spark, tiny)
    want = refresh.result.tables(spark)
    assert not diff_rows([tuple(r) for r in restarted.collect()], [tuple(r) for r in want.collect()])


def test_stopped_run_ends_with_a_fail_event(spark, tiny):
    root = new_run_folder(spark, "stopped")
    first = LayeredRefresh(spark, tiny, root)
    with pytest.raises(Exception):
        first.run(stop_after="ingest")
    second = LayeredRefresh(spark, tiny, root)
    second.run()
    flow = (second.events.read().where("job.name = 'full_refresh'")
            .orderBy("eventTime").select("eventType").collect())
    assert [r[0] for r in flow] == ["START", "FAIL", "START", "COMPLETE"]


def test_missing_source_is_retried_then_skipped(spark, tiny, monkeypatch):
    manifest = marketplace_manifest() + [SourceEntry("extra", "no_such_table")]
    refresh = LayeredRefresh(spark, tiny, new_run_folder(spark, "missing"), manifest=manifest, ingest_retries=2)
    read, attempts = refresh.read_source, []
    monkeypatch.setattr(refresh, "read_source", lambda entry: attempts.append(entry.table) or read(entry))
    refresh.run()
    assert attempts.count("extra") == 3 and attempts.count("orders") == 1
    statuses = {s.table: s.status for s in refresh.result.ingest}
    assert statuses["extra"] == "missing" and statuses["orders"] == "loaded"
    failed = refresh.events.read().where("job.name = 'ingest_extra' AND eventType = 'FAIL'")
    assert failed.count() == 1
    assert failed.first()["run"]["facets"]["errorMessage"]["message"]
    assert "mart_monthly_kpis" in refresh.result.written


def test_a_checker_that_throws_leaves_a_marked_copy(spark, tiny, monkeypatch):
    def broken(rows, rules):
        raise RuntimeError("made to fail")

    refresh = LayeredRefresh(spark, tiny, new_run_folder(spark, "fallback"))
    refresh.ingest()
    monkeypatch.setattr("mercata.plans.refresh.evaluate_rules", broken)
    assert refresh.validate().count() == 0
    assert refresh.result.fallback["orders"] and not refresh.result.fallback["sellers"]
    assert refresh.wh.read("validated_orders").count() == refresh.wh.read("raw_orders").count()
    status = (refresh.events.read().where("job.name = 'validate_orders' AND eventType = 'COMPLETE'")
              .select("run.facets.dataQualityMetrics.status").collect())
    assert [row[0] for row in status] == ["fallback"]


def test_quality_results_round_trip(spark, tiny):
    direct = warehouse_jobs.quality_validation(spark, tiny)
    back = warehouse_jobs.quality_results_roundtrip(spark, tiny)
    assert back.count() == 11
    assert back.schema == direct.schema
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in direct.collect()])


def test_source_fallback_counts_agree(spark, tiny):
    rows = warehouse_jobs.source_fallback(spark, tiny).collect()
    got = {(r["scenario"], r["table_name"]): (r["source_table"], r["staged_rows"]) for r in rows}
    assert got[("raw_only", "orders")][0] == "raw_orders"
    assert got[("with_validated", "orders")][0] == "validated_orders"
    assert got[("raw_only", "orders")][1] == got[("with_validated", "orders")][1]
    assert got[("raw_only", "order_payments")][1] == got[("with_validated", "order_payments")][1]


def test_kpi_csv_export_round_trip(spark, tiny):
    back = warehouse_jobs.kpi_csv_export(spark, tiny, "2022-01", "2022-12")
    want = commerce.monthly_kpis(spark, tiny).where("month_label BETWEEN '2022-01' AND '2022-12'")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in want.schema]
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in want.collect()])


def test_table_profile_counts_tables_and_columns(spark, refresh):
    from mercata.plans.refresh import table_profile

    rows = {r["table_name"]: r for r in table_profile(refresh.wh).collect()}
    assert len(rows) == ALL_TABLES and all(r["table_count"] == ALL_TABLES for r in rows.values())
    assert (rows["stg_orders"]["columns"], rows["stg_customers"]["columns"], rows["stg_order_items"]["columns"],
            rows["stg_order_payments"]["columns"], rows["fact_orders"]["columns"],
            rows["mart_monthly_kpis"]["columns"]) == (8, 4, 7, 5, 21, 13)


def test_rerun_without_a_source_builds_nothing_from_old_tables(spark, tiny, tmp_path):
    """Orders are missing in the second run, so nothing that needs them is built again."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in os.listdir(tiny):
        os.symlink(os.path.join(tiny, name), landing / name)
    root = str(tmp_path / "warehouse")
    LayeredRefresh(spark, str(landing), root).run()
    os.unlink(landing / "shop_orders.parquet")
    second = LayeredRefresh(spark, str(landing), root)
    result = second.run()
    assert not {"raw_orders", "validated_orders", "stg_orders", "fact_orders", "mart_monthly_kpis"} & set(result.written)
    assert {"stg_customers", "stg_order_items", "validated_products"} <= set(result.written)
