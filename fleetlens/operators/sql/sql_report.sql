-- One statement over one snapshot interval per instance and plan.
WITH req AS (
  SELECT request_id, kind, db, container, begin_time AS t, 'a' AS period,
         CASE WHEN kind = 'SQLRPT' THEN 1 ELSE coalesce(n_snaps, 1) END AS n,
         list_filter(list_transform(string_split(regexp_replace(instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS insts_a,
         list_filter(list_transform(string_split(regexp_replace(instances_b, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS insts_b,
         sql_id
  FROM report_requests WHERE kind <> 'ASH'
  UNION ALL
  SELECT request_id, kind, db, container, begin_time_b, 'b', coalesce(n_snaps, 1),
         list_filter(list_transform(string_split(regexp_replace(instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL),
         list_filter(list_transform(string_split(regexp_replace(instances_b, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL),
         sql_id
  FROM report_requests WHERE kind IN ('AWR_DIFF', 'AWR_DIFF_GLOBAL')),
names AS (SELECT db, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, min(dbid) AS dbid
          FROM container_states GROUP BY ALL),
r AS (SELECT req.*, names.dbid FROM req LEFT JOIN names
      ON names.db = req.db AND names.k = lower(regexp_replace(req.container, '^\s+|\s+$', '', 'g'))),
s AS (SELECT db, dbid, snap_id, min(end_interval_time) AS min_end, max(end_interval_time) AS max_end
      FROM snapshots GROUP BY ALL),
b AS (SELECT r.request_id, r.period, min(s.snap_id) AS begin_snap
      FROM r JOIN s ON s.db = r.db AND s.dbid = r.dbid AND s.max_end >= r.t GROUP BY ALL),
win AS (SELECT r.*, b.begin_snap, b.begin_snap + r.n AS end_snap,
               CASE WHEN len(r.insts_a) > 0 THEN r.insts_a END AS lst_a,
               CASE WHEN len(r.insts_b) > 0 THEN r.insts_b END AS lst_b
        FROM r JOIN b USING (request_id, period)
        JOIN s e ON e.db = r.db AND e.dbid = r.dbid AND e.snap_id = b.begin_snap + r.n
        WHERE r.n >= 1),
d AS (SELECT DISTINCT * FROM sql_stat_deltas),
x AS (SELECT win.request_id, d.* FROM win JOIN d ON d.db = win.db AND d.dbid = win.dbid
        AND d.snap_id > win.begin_snap AND d.snap_id <= win.end_snap AND d.sql_id = win.sql_id
      WHERE win.kind = 'SQLRPT' AND (win.lst_a IS NULL OR list_contains(win.lst_a, d.inst_id))),
g AS (SELECT request_id, inst_id, plan_hash_value, sum(executions_delta)::HUGEINT AS ex, sum(rows_processed_delta)::HUGEINT AS rp,
             sum(buffer_gets_delta)::HUGEINT AS gets, sum(elapsed_time_delta)::HUGEINT AS el, sum(cpu_time_delta)::HUGEINT AS cpu
      FROM x GROUP BY ALL)
SELECT request_id, inst_id, plan_hash_value, CAST(ex AS BIGINT) AS executions, CAST(rp AS BIGINT) AS rows_processed,
       CAST(gets AS BIGINT) AS buffer_gets, CAST(el AS DOUBLE) / 1e6 AS elapsed_sec, CAST(cpu AS DOUBLE) / 1e6 AS cpu_sec,
       CASE WHEN ex <> 0 THEN CAST((200 * el + ex * 1000000) // (2 * ex * 1000000) AS DOUBLE) / 100 END AS elapsed_per_exec,
       CASE WHEN ex <> 0 THEN CAST((200 * cpu + ex * 1000000) // (2 * ex * 1000000) AS DOUBLE) / 100 END AS cpu_per_exec,
       CASE WHEN ex <> 0 THEN CAST((200 * gets + ex) // (2 * ex) AS DOUBLE) / 100 END AS gets_per_exec,
       CASE WHEN ex <> 0 THEN CAST((200 * rp + ex) // (2 * ex) AS DOUBLE) / 100 END AS rows_per_exec
FROM g
