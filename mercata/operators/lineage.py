"""Lineage analytics over a run-event table of any size.

Edges, nodes, job catalogue, audit, metrics, run durations and downstream
reachability are all grouped aggregates or joins on the event table. Per
event, inputs x outputs are paired; events are first collapsed to distinct
(inputs, job, outputs) lists with a count, so repeated runs are paired once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions import last_path_segment, list_size, non_empty, null_as, parse_event_time
from mercata.operators.ordering import rank_within, with_position
from mercata.operators.upstream import newest_upstream
from mercata.session import pinned

# Markers that place a dataset name in a layer, tried in this order; a name
# with none of them is raw.
LAYER_MARKERS = [("file://", "source"), ("/raw_", "raw"), ("/validated_", "validated"),
                 ("/stg_", "stg"), ("/fact_", "fact"), ("/mart_", "mart")]
LAYER_ORDER = ["source", "raw", "validated", "stg", "fact", "mart"]


def names_of(c: str) -> Column:
    """Dataset names of an input/output list, null names as ``?``."""
    return F.transform(F.coalesce(F.col(c), F.array()), lambda d: null_as(d["name"]))


def event_time(events: DataFrame) -> Column:
    return parse_event_time(events["eventTime"])


def complete_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("eventType") == "COMPLETE")


def accepted_events(events: DataFrame) -> DataFrame:
    """COMPLETE events whose input and output lists are both non-empty."""
    return complete_events(events).where(non_empty("inputs") & non_empty("outputs"))


def edges(events: DataFrame) -> DataFrame:
    """Distinct (source, job_name, target) edges with their occurrence counts."""
    lists = (accepted_events(events)
             .groupBy(names_of("inputs").alias("ins"), null_as(F.col("job.name")).alias("job_name"),
                      names_of("outputs").alias("outs"))
             .agg(F.count(F.lit(1)).alias("n")))
    pairs = (lists.select(F.explode("ins").alias("source"), "job_name", "outs", "n")
             .select("source", "job_name", F.explode("outs").alias("target"), "n"))
    return pairs.groupBy("source", "job_name", "target").agg(F.sum("n").cast("long").alias("occurrences"))


def layer_of(name: Column) -> Column:
    expr = F.lit("raw")
    for marker, layer in reversed(LAYER_MARKERS):
        expr = F.when(name.contains(marker), F.lit(layer)).otherwise(expr)
    return expr


def nodes(edge_df: DataFrame) -> DataFrame:
    """Every dataset on an edge, with its short label and layer."""
    names = (edge_df.select(F.explode(F.array("source", "target")).alias("dataset")).distinct())
    return names.select("dataset", last_path_segment("dataset").alias("label"),
                        layer_of(F.col("dataset")).alias("layer"))


def layout(node_df: DataFrame) -> DataFrame:
    """Layer column, rank by name within the layer, and the centred offset.

    The rank is a position over the (layer, name) order computed by range
    partitioning, so a layer holding most datasets is still spread out.
    """
    idx = F.array_position(F.array(*[F.lit(x) for x in LAYER_ORDER]), F.col("layer")) - 1
    ranked = rank_within(node_df.select("dataset", "layer"), "layer", [F.col("dataset").asc()], name="rank")
    sizes = node_df.groupBy("layer").agg(F.count(F.lit(1)).alias("size"))
    return (ranked.join(sizes, "layer")
            .select("dataset", "layer", idx.cast("int").alias("layer_index"), F.col("rank").cast("long"),
                    (F.col("rank") - F.col("size") / 2.0).alias("offset")))


def jobs(events: DataFrame, newest: bool = True) -> DataFrame:
    """Per job, the input and output names of its newest accepted event.

    Newest by event time (a missing time is oldest), ties to the greater
    namespace and then run id. ``newest=False`` keeps the oldest instead.
    """
    e = accepted_events(events)
    t = event_time(e)
    key = F.struct(t.isNotNull().alias("known"), t.alias("t"), F.col("job.namespace").alias("ns"),
                   F.col("run.runId").alias("run"))
    pick = F.max_by if newest else F.min_by
    chosen = F.struct(names_of("inputs").alias("inputs"), names_of("outputs").alias("outputs"))
    return (e.groupBy(null_as(F.col("job.name")).alias("job_name"))
            .agg(pick(chosen, key).alias("c"))
            .select("job_name", F.col("c.inputs").alias("inputs"), F.col("c.outputs").alias("outputs")))


def audit(events: DataFrame) -> DataFrame:
    """Every COMPLETE event with its input and output counts, OK or INCOMPLETE."""
    e = complete_events(events)
    ins, outs = list_size("inputs"), list_size("outputs")
    return e.select(F.col("job.namespace").alias("job_namespace"), null_as(F.col("job.name")).alias("job_name"),
                    F.col("run.runId").alias("run_id"), ins.alias("inputs"), outs.alias("outputs"),
                    F.when((ins > 0) & (outs > 0), "OK").otherwise("INCOMPLETE").alias("status"))


def summary(events: DataFrame) -> DataFrame:
    """One row of counts: events, complete, jobs, datasets, edges, OK, incomplete, intact.

    An event has as many edges as it has pairs of an input and an output, so
    all counts but the datasets come from one aggregate over the events.
    """
    complete = F.col("eventType") == "COMPLETE"
    ins, outs = list_size("inputs"), list_size("outputs")
    ok = F.coalesce(complete & (ins > 0) & (outs > 0), F.lit(False))
    datasets = accepted_events(events).select(F.explode(F.concat(names_of("inputs"), names_of("outputs"))).alias("name"))
    counts = events.agg(
        F.count(F.lit(1)).alias("events"), F.count_if(complete).alias("complete_events"),
        F.count_distinct(F.when(ok, null_as(F.col("job.name")))).alias("jobs"),
        F.coalesce(F.sum(F.when(ok, ins * outs)), F.lit(0)).cast("long").alias("edges"),
        F.count_if(ok).alias("ok_events"))
    return counts.select(
        "events", "complete_events", "jobs", datasets.distinct().agg(F.count(F.lit(1))).scalar().alias("datasets"),
        "edges", "ok_events", (F.col("complete_events") - F.col("ok_events")).alias("incomplete_events"),
        (F.col("complete_events") == F.col("ok_events")).alias("intact"))


def metrics(events: DataFrame) -> DataFrame:
    """Run metrics of COMPLETE events as typed columns; absent or bad text is null."""
    m = F.col("run.facets.dataQualityMetrics")

    def whole(field: str) -> Column:
        return m[field].try_cast("long")

    fb = m["fallback"]
    return complete_events(events).select(
        F.col("job.namespace").alias("job_namespace"), null_as(F.col("job.name")).alias("job_name"),
        F.col("run.runId").alias("run_id"),
        whole("rowCount").alias("row_count"), whole("cols").alias("cols"),
        whole("dupRemov").alias("dup_removed"), whole("geTotal").alias("rules_total"),
        whole("gePassaram").alias("rules_passed"),
        F.when(fb == "true", True).when(fb == "false", False).alias("fallback"),
        m["status"].alias("status"))


def run_durations(events: DataFrame) -> DataFrame:
    """Per run id: its end event's job and outcome, start and end, and duration.

    The end event is the latest COMPLETE or FAIL by time (FAIL wins a tie); the
    start is the earliest START. Exact repeats are the same event, so taking
    the min and max over them changes nothing and no de-duplication shuffle is
    needed.
    """
    t = event_time(events)
    is_end = F.col("eventType").isin("COMPLETE", "FAIL")
    end_key = F.struct(t.isNotNull().alias("known"), t.alias("t"), (F.col("eventType") == "FAIL").alias("fail"),
                       F.col("job.namespace").alias("ns"), null_as(F.col("job.name")).alias("name"))
    per_run = events.groupBy(F.col("run.runId").alias("run_id")).agg(
        F.max(F.when(is_end, end_key)).alias("end"),
        F.min(F.when(F.col("eventType") == "START", t)).alias("started_at"))
    micros = F.unix_micros(F.col("end.t")) - F.unix_micros(F.col("started_at"))
    return (per_run.where(F.col("end").isNotNull())
            .select("run_id", F.col("end.ns").alias("job_namespace"), F.col("end.name").alias("job_name"),
                    F.when(F.col("end.fail"), "FAIL").otherwise("COMPLETE").alias("outcome"),
                    "started_at", F.col("end.t").alias("ended_at"),
                    F.call_function("div", micros, F.lit(1_000_000)).cast("long").alias("duration_seconds")))


def recent_events(events: DataFrame) -> DataFrame:
    """Events newest first (missing times last) with a 1-based position."""
    e = events.select(event_time(events).alias("event_time"), F.col("eventType").alias("event_type"),
                      F.col("job.namespace").alias("job_namespace"), F.col("job.name").alias("job_name"),
                      F.col("run.runId").alias("run_id"))
    order = [F.col("event_time").desc_nulls_last(), F.col("job_namespace").asc_nulls_last(),
             F.col("job_name").asc_nulls_last(), F.col("run_id").asc_nulls_last(),
             F.col("event_type").asc_nulls_last()]
    return (with_position(e, order)
            .select("position", "event_time", "event_type", "job_namespace", "job_name", "run_id"))


def reachability(edge_df: DataFrame) -> DataFrame:
    """Every (dataset, downstream) pair joined by a path, with the fewest hops.

    Breadth-first expansion: each round joins the newest pairs to the edges on
    their end node and keeps those not reached before, until there are none.
    Only new pairs are stored in a round; the result is the union of all
    rounds.
    """
    links = pinned(edge_df.select(F.col("source").alias("mid"), F.col("target").alias("downstream")).distinct())
    newest = links.select(F.col("mid").alias("dataset"), "downstream", F.lit(1).cast("long").alias("hops"))
    reached, hops = newest, 1
    while True:
        hops += 1
        step = (newest.select("dataset", F.col("downstream").alias("mid"))
                .join(links, "mid").select("dataset", "downstream").distinct())
        newest = pinned(step.join(reached, ["dataset", "downstream"], "left_anti")
                        .withColumn("hops", F.lit(hops).cast("long")))
        if newest.isEmpty():
            return reached
        reached = reached.unionByName(newest)


def freshness(events: DataFrame) -> DataFrame:
    """Per dataset: when it was last written, its newest upstream dataset, and whether it is stale.

    A dataset is stale when something upstream of it, however many steps away,
    was written later. Upstream datasets that were never written, or at an
    unknown time, are ignored. Equal times go to the smaller name.
    """
    written = (accepted_events(events)
               .select(F.explode(names_of("outputs")).alias("dataset"), event_time(events).alias("at"))
               .groupBy("dataset").agg(F.max("at").alias("last_written_at")))
    links = edges(events)
    return (nodes(links).select("dataset").join(written, "dataset", "left")
            .join(newest_upstream(links, written), "dataset", "left")
            .withColumn("stale", F.col("newest_upstream_at") > F.col("last_written_at")))


def all_metrics(events: DataFrame) -> DataFrame:
    """One row per event and metric, for events read with ``OPEN_EVENT_SCHEMA``.

    Entries whose name begins with ``_`` describe the facet and are left out.
    """
    return (events.select(F.col("job.name").alias("job_name"),
                          F.explode("run.facets.dataQualityMetrics").alias("metric", "value"))
            .where(~F.col("metric").startswith("_")))


def scan_summary(events: DataFrame) -> DataFrame:
    """Flat view of scanned events: type, raw time text, run, job, list sizes, row count."""
    return events.select(
        F.col("eventType").alias("event_type"), F.col("eventTime").alias("event_time"),
        F.col("run.runId").alias("run_id"), F.col("job.namespace").alias("job_namespace"),
        F.col("job.name").alias("job_name"), list_size("inputs").alias("input_count"),
        list_size("outputs").alias("output_count"),
        F.col("run.facets.dataQualityMetrics.rowCount").try_cast("long").alias("row_count"))


def job_datasets(events: DataFrame) -> DataFrame:
    """Long form of the job catalogue over all accepted events.

    One row per (job_name, direction, dataset): direction is ``input`` or
    ``output`` and ``events`` counts the accepted events that listed it, so a
    job whose inputs changed between runs shows every dataset it ever used.
    """
    e = accepted_events(events).select(null_as(F.col("job.name")).alias("job_name"),
                                       names_of("inputs").alias("input"), names_of("outputs").alias("output"))
    lists = e.groupBy("job_name", "input", "output").agg(F.count(F.lit(1)).alias("n"))
    long = lists.unpivot(["job_name", "n"], ["input", "output"], "direction", "datasets")
    return (long.select("job_name", "direction", F.explode(F.array_distinct("datasets")).alias("dataset"), "n")
            .groupBy("job_name", "direction", "dataset").agg(F.sum("n").cast("long").alias("events")))
