"""Queries without a SQL statement: checked against brute force or their error bounds."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from duck import run_sql

from mercata.operators import lineage as L
from mercata.plans import commerce, lineage_reports, lineage_sql


def _bfs_pairs(edges: list[tuple[str, str]]) -> dict[tuple[str, str], int]:
    out = defaultdict(set)
    for s, t in edges:
        out[s].add(t)
    pairs = {}
    for start in list(out):
        seen = {}
        queue = deque((t, 1) for t in out[start])
        while queue:
            node, hops = queue.popleft()
            if node in seen:
                continue
            seen[node] = hops
            queue.extend((t, hops + 1) for t in out.get(node, ()))
        for node, hops in seen.items():
            pairs[(start, node)] = hops
    return pairs


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reachability_equals_breadth_first_search(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    _, edge_rows = run_sql(folder, lineage_sql.EDGE_COUNTS_SQL)
    want = _bfs_pairs([(s, t) for s, _, t, _ in edge_rows])
    got = {(r["dataset"], r["downstream"]): r["hops"]
           for r in lineage_reports.lineage_reachability(spark, folder).collect()}
    assert got == want


def test_reachability_on_a_cycle_and_a_shortcut(spark):
    # Made-up graph: a -> b -> c -> a (a cycle) and a shortcut a -> c.
    edges = spark.createDataFrame([("a", "j", "b", 1), ("b", "j", "c", 1), ("c", "j", "a", 1), ("a", "j", "c", 1)],
                                  "source string, job_name string, target string, occurrences long")
    got = {(r["dataset"], r["downstream"]): r["hops"] for r in L.reachability(edges).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "a"): 2, ("b", "c"): 1, ("b", "a"): 2, ("b", "b"): 3,
                   ("c", "a"): 1, ("c", "b"): 2, ("c", "c"): 2}


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = {r["month"]: r for r in commerce.monthly_customers_approx(spark, sf001).collect()}
    exact = {r["month"]: r for r in commerce.monthly_kpis(spark, sf001).collect()}
    assert set(est) == set(exact)
    for month, r in exact.items():
        assert abs(est[month]["customers_estimate"] - r["customer_count"]) <= 0.05 * r["customer_count"]
        assert abs(est[month]["orders_estimate"] - r["order_count"]) <= 0.05 * r["order_count"]


def test_quantile_estimates_have_bounded_rank_error(spark, sf001):
    values = sorted(r[0] for r in commerce.distribution_base(spark, sf001).select("paid_total").collect()
                    if r[0] is not None)
    n = len(values)
    rows = sorted(commerce.order_value_quantiles_approx(spark, sf001).collect(), key=lambda r: r["p"])
    assert [r["p"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    previous = None
    for r in rows:
        below = sum(1 for v in values if v < r["value"]) / n
        at_or_below = sum(1 for v in values if v <= r["value"]) / n
        assert below <= r["p"] + 0.01 and at_or_below >= r["p"] - 0.01
        assert r["value"] in values
        assert previous is None or r["value"] >= previous
        previous = r["value"]


def test_edges_from_made_up_events(spark):
    # Made-up events: a 2 x 2 event run twice, one with no inputs, one FAIL.
    from mercata.sources.events import EVENT_SCHEMA

    def ev(kind, job, ins, outs, t="2024-01-01T00:00:00Z"):
        return (kind, t, ("r", None), ("ns", job), None if ins is None else [("ns", d) for d in ins],
                [("ns", d) for d in outs], "p", "s")

    rows = [ev("COMPLETE", "j", ["w://n/raw_a", "w://n/raw_b"], ["w://n/stg_x", "w://n/tmp_y"]),
            ev("COMPLETE", "j", ["w://n/raw_a", "w://n/raw_b"], ["w://n/stg_x", "w://n/tmp_y"]),
            ev("COMPLETE", "k", None, ["w://n/mart_m"]),
            ev("FAIL", "k", ["w://n/fact_f"], ["w://n/mart_m"])]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    edges = {(r["source"], r["target"]): r["occurrences"] for r in L.edges(events).collect()}
    assert edges == {(s, t): 2 for s in ["w://n/raw_a", "w://n/raw_b"] for t in ["w://n/stg_x", "w://n/tmp_y"]}
    layers = {r["dataset"]: (r["label"], r["layer"]) for r in L.nodes(L.edges(events)).collect()}
    assert layers["w://n/tmp_y"] == ("tmp_y", "raw") and layers["w://n/stg_x"] == ("stg_x", "stg")
    audit = sorted((r["job_name"], r["status"]) for r in L.audit(events).collect())
    assert audit == [("j", "OK"), ("j", "OK"), ("k", "INCOMPLETE")]
    summary = L.summary(events).first()
    assert (summary["events"], summary["complete_events"], summary["jobs"], summary["datasets"],
            summary["edges"], summary["intact"]) == (4, 3, 1, 4, 8, False)


def test_job_catalogue_newest_or_oldest_event(spark):
    # Made-up events: one job whose inputs changed between runs, plus an
    # event without a time, which counts as the oldest.
    from mercata.sources.events import EVENT_SCHEMA

    def ev(t, ins, run):
        return ("COMPLETE", t, (run, None), ("ns", "job"), [("ns", d) for d in ins], [("ns", "out")], "p", "s")

    events = spark.createDataFrame([ev("2024-01-01T00:00:00Z", ["a"], "r1"),
                                    ev("2024-02-01T00:00:00+00:00", ["a", "b"], "r2"),
                                    ev(None, ["z"], "r0")], EVENT_SCHEMA)
    newest = L.jobs(events).first()
    oldest = L.jobs(events, newest=False).first()
    assert (newest["inputs"], newest["outputs"]) == (["a", "b"], ["out"])
    assert oldest["inputs"] == ["z"]
