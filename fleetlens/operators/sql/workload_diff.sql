-- Statement-by-statement comparison of two periods (AWR_DIFF).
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
okreq AS (SELECT request_id FROM win WHERE kind = 'AWR_DIFF' GROUP BY request_id HAVING count(*) = 2),
w2 AS (SELECT win.*, CASE WHEN win.period = 'a' THEN [coalesce(win.lst_a[1], 1)] ELSE [coalesce(win.lst_b[1], win.lst_a[1], 1)] END AS insts FROM win JOIN okreq USING (request_id)),
x AS (SELECT w2.request_id, w2.period, d.* FROM w2 JOIN d ON d.db = w2.db AND d.dbid = w2.dbid
        AND d.snap_id > w2.begin_snap AND d.snap_id <= w2.end_snap
      WHERE w2.insts IS NULL OR list_contains(w2.insts, d.inst_id)),
g AS (SELECT request_id, sql_id,
             sum(executions_delta) FILTER (WHERE period = 'a') AS ex_a, sum(executions_delta) FILTER (WHERE period = 'b') AS ex_b,
             sum(elapsed_time_delta) FILTER (WHERE period = 'a')::HUGEINT AS el_a, sum(elapsed_time_delta) FILTER (WHERE period = 'b')::HUGEINT AS el_b,
             sum(buffer_gets_delta) FILTER (WHERE period = 'a') AS g_a, sum(buffer_gets_delta) FILTER (WHERE period = 'b') AS g_b,
             count(*) FILTER (WHERE period = 'a') AS n_a, count(*) FILTER (WHERE period = 'b') AS n_b
      FROM x GROUP BY ALL)
SELECT request_id, sql_id, CAST(ex_a AS BIGINT) AS executions_a, CAST(ex_b AS BIGINT) AS executions_b,
       CAST(el_a AS DOUBLE) / 1e6 AS elapsed_sec_a, CAST(el_b AS DOUBLE) / 1e6 AS elapsed_sec_b,
       CAST(g_a AS BIGINT) AS gets_a, CAST(g_b AS BIGINT) AS gets_b,
       CAST(coalesce(el_b, 0) - coalesce(el_a, 0) AS DOUBLE) / 1e6 AS elapsed_diff,
       CASE WHEN n_a > 0 AND el_a <> 0 THEN sign(coalesce(el_b, 0) - el_a) * sign(el_a) *
            CAST((200 * abs(100 * (coalesce(el_b, 0) - el_a)) + abs(el_a)) // (2 * abs(el_a)) AS DOUBLE) / 100 END AS pct_change,
       CASE WHEN n_a > 0 AND n_b > 0 THEN 'both' WHEN n_a > 0 THEN 'only_a' ELSE 'only_b' END AS presence
FROM g
