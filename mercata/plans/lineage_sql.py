"""DuckDB SQL that states what the lineage reports return, used to test them."""

from __future__ import annotations

# Event time text as a UTC instant; other text is null.
_EVENT_TIME = ("CASE WHEN regexp_full_match(trim(eventTime), "
               r"'\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})') "
               "THEN TRY_CAST(trim(eventTime) AS TIMESTAMPTZ) END")

_ACCEPTED = """
accepted AS (
  SELECT * FROM lineage_events
  WHERE eventType = 'COMPLETE' AND coalesce(len(inputs), 0) > 0 AND coalesce(len(outputs), 0) > 0
),
pairs AS (
  SELECT coalesce(i.name, '?') AS source, coalesce(a.job.name, '?') AS job_name, coalesce(o.name, '?') AS target
  FROM accepted a, unnest(a.inputs) AS t1(i), unnest(a.outputs) AS t2(o)
),
edges AS (SELECT source, job_name, target, count(*) AS occurrences FROM pairs GROUP BY ALL),
nodes AS (
  SELECT dataset, CASE WHEN position('/' IN dataset) > 0 THEN regexp_extract(dataset, '[^/]*$') ELSE dataset END AS label,
         CASE WHEN contains(dataset, 'file://') THEN 'source' WHEN contains(dataset, '/raw_') THEN 'raw'
              WHEN contains(dataset, '/validated_') THEN 'validated' WHEN contains(dataset, '/stg_') THEN 'stg'
              WHEN contains(dataset, '/fact_') THEN 'fact' WHEN contains(dataset, '/mart_') THEN 'mart'
              ELSE 'raw' END AS layer
  FROM (SELECT source AS dataset FROM edges UNION SELECT target FROM edges)
),
audit AS (
  SELECT job.namespace AS job_namespace, coalesce(job.name, '?') AS job_name, run.runId AS run_id,
         coalesce(len(inputs), 0) AS inputs, coalesce(len(outputs), 0) AS outputs,
         CASE WHEN coalesce(len(inputs), 0) > 0 AND coalesce(len(outputs), 0) > 0 THEN 'OK' ELSE 'INCOMPLETE' END
           AS status
  FROM lineage_events WHERE eventType = 'COMPLETE'
)"""

EDGE_COUNTS_SQL = "WITH " + _ACCEPTED + "\nSELECT * FROM edges"
DATASET_NODES_SQL = "WITH " + _ACCEPTED + "\nSELECT * FROM nodes"
EVENT_AUDIT_SQL = "WITH " + _ACCEPTED + "\nSELECT * FROM audit"

LAYER_LAYOUT_SQL = "WITH " + _ACCEPTED + """
SELECT dataset, layer,
       CAST(list_position(['source', 'raw', 'validated', 'stg', 'fact', 'mart'], layer) - 1 AS INTEGER) AS layer_index,
       row_number() OVER (PARTITION BY layer ORDER BY dataset) - 1 AS rank,
       row_number() OVER (PARTITION BY layer ORDER BY dataset) - 1 - count(*) OVER (PARTITION BY layer) / 2.0
         AS offset
FROM nodes"""

NEWEST_JOB_LISTS_SQL = "WITH " + _ACCEPTED + f""",
ranked AS (
  SELECT coalesce(job.name, '?') AS job_name,
         list_transform(inputs, lambda d: coalesce(d.name, '?')) AS inputs,
         list_transform(outputs, lambda d: coalesce(d.name, '?')) AS outputs,
         row_number() OVER (PARTITION BY coalesce(job.name, '?')
                            ORDER BY ({_EVENT_TIME}) DESC NULLS LAST, job.namespace DESC NULLS LAST,
                                     run.runId DESC NULLS LAST) AS rn
  FROM accepted
)
SELECT job_name, inputs, outputs FROM ranked WHERE rn = 1"""

LINEAGE_SUMMARY_SQL = "WITH " + _ACCEPTED + """,
jobs AS (SELECT DISTINCT coalesce(job.name, '?') AS job_name FROM accepted)
SELECT (SELECT count(*) FROM lineage_events) AS events, (SELECT count(*) FROM audit) AS complete_events,
       (SELECT count(*) FROM jobs) AS jobs, (SELECT count(*) FROM nodes) AS datasets,
       (SELECT coalesce(sum(occurrences), 0) FROM edges) AS edges,
       (SELECT count_if(status = 'OK') FROM audit) AS ok_events,
       (SELECT count_if(status = 'INCOMPLETE') FROM audit) AS incomplete_events,
       (SELECT count_if(status = 'INCOMPLETE') FROM audit) = 0 AS intact"""

RUN_METRICS_SQL = """
SELECT job.namespace AS job_namespace, coalesce(job.name, '?') AS job_name, run.runId AS run_id,
       TRY_CAST(run.facets.dataQualityMetrics.rowCount AS BIGINT) AS row_count,
       TRY_CAST(run.facets.dataQualityMetrics.cols AS BIGINT) AS cols,
       TRY_CAST(run.facets.dataQualityMetrics.dupRemov AS BIGINT) AS dup_removed,
       TRY_CAST(run.facets.dataQualityMetrics.geTotal AS BIGINT) AS rules_total,
       TRY_CAST(run.facets.dataQualityMetrics.gePassaram AS BIGINT) AS rules_passed,
       CASE run.facets.dataQualityMetrics.fallback WHEN 'true' THEN true WHEN 'false' THEN false END AS fallback,
       run.facets.dataQualityMetrics.status AS status
FROM lineage_events WHERE eventType = 'COMPLETE'"""

RUN_DURATIONS_SQL = f"""
WITH e AS (SELECT *, {_EVENT_TIME} AS t FROM lineage_events),
ends AS (
  SELECT run.runId AS run_id, job.namespace AS job_namespace, coalesce(job.name, '?') AS job_name,
         eventType AS outcome, t AS ended_at,
         row_number() OVER (PARTITION BY run.runId ORDER BY t DESC NULLS LAST, (eventType = 'FAIL') DESC,
                            job.namespace DESC, coalesce(job.name, '?') DESC) AS rn
  FROM e WHERE eventType IN ('COMPLETE', 'FAIL')
),
starts AS (SELECT run.runId AS run_id, min(t) AS started_at FROM e WHERE eventType = 'START' GROUP BY 1)
SELECT run_id, job_namespace, job_name, outcome, started_at, ended_at,
       CAST(CASE WHEN d >= 0 THEN d // 1000000 ELSE -((-d) // 1000000) END AS BIGINT) AS duration_seconds
FROM (SELECT ends.*, started_at, epoch_us(ended_at) - epoch_us(started_at) AS d
      FROM ends LEFT JOIN starts USING (run_id) WHERE rn = 1)"""

NEWEST_FIRST_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, job_namespace NULLS LAST, job_name NULLS LAST,
                                   run_id NULLS LAST, event_type NULLS LAST) AS position,
       event_time, event_type, job_namespace, job_name, run_id
FROM (SELECT {_EVENT_TIME} AS event_time, eventType AS event_type, job.namespace AS job_namespace,
             job.name AS job_name, run.runId AS run_id FROM lineage_events)"""

JOB_DATASETS_SQL = "WITH " + _ACCEPTED + """,
listed AS (
  SELECT coalesce(a.job.name, '?') AS job_name, 'input' AS direction, d AS dataset
  FROM accepted a, unnest(list_distinct(list_transform(a.inputs, lambda x: coalesce(x.name, '?')))) AS t(d)
  UNION ALL
  SELECT coalesce(a.job.name, '?'), 'output', d
  FROM accepted a, unnest(list_distinct(list_transform(a.outputs, lambda x: coalesce(x.name, '?')))) AS t(d)
)
SELECT job_name, direction, dataset, count(*) AS events FROM listed GROUP BY ALL"""

AUDIT_COUNTS_BY_JOB_SQL = "WITH " + _ACCEPTED + """
SELECT job_name, count(*) AS complete_events, count_if(status = 'OK') AS ok_events,
       count_if(status = 'INCOMPLETE') AS incomplete_events
FROM audit GROUP BY job_name"""

DOWNSTREAM_HOPS_SQL = "WITH RECURSIVE " + _ACCEPTED + """,
links AS (SELECT DISTINCT source, target FROM edges),
walk(dataset, downstream, hops) AS (
  SELECT source, target, 1 FROM links
  UNION
  SELECT w.dataset, l.target, w.hops + 1
  FROM walk w JOIN links l ON l.source = w.downstream
  WHERE w.hops < (SELECT count(*) FROM nodes)
)
SELECT dataset, downstream, CAST(min(hops) AS BIGINT) AS hops FROM walk GROUP BY dataset, downstream"""

STALE_DATASETS_SQL = DOWNSTREAM_HOPS_SQL.rsplit("\nSELECT", 1)[0] + f""",
written AS (
  SELECT coalesce(o.name, '?') AS dataset, max({_EVENT_TIME}) AS at
  FROM accepted a, unnest(a.outputs) AS t(o) GROUP BY 1
),
newest AS (
  SELECT DISTINCT ON (w.downstream) w.downstream AS dataset, w.dataset AS newest_upstream, u.at AS newest_upstream_at
  FROM walk w JOIN written u ON u.dataset = w.dataset
  WHERE w.dataset <> w.downstream AND u.at IS NOT NULL
  ORDER BY w.downstream, u.at DESC, w.dataset
)
SELECT dataset, w.at AS last_written_at, newest_upstream, newest_upstream_at, newest_upstream_at > w.at AS stale
FROM nodes LEFT JOIN written w USING (dataset) LEFT JOIN newest USING (dataset)"""
