-- Request periods resolved to dbid and begin/end snapshot ids.
WITH req AS (
  SELECT request_id, db, container, begin_time AS t, 'a' AS period,
         CASE WHEN kind = 'SQLRPT' THEN 1 ELSE coalesce(n_snaps, 1) END AS n
  FROM report_requests WHERE kind <> 'ASH'
  UNION ALL
  SELECT request_id, db, container, begin_time_b, 'b', coalesce(n_snaps, 1)
  FROM report_requests WHERE kind IN ('AWR_DIFF', 'AWR_DIFF_GLOBAL')),
names AS (SELECT db, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, min(dbid) AS dbid
          FROM container_states GROUP BY ALL),
r AS (SELECT req.*, names.dbid FROM req LEFT JOIN names
      ON names.db = req.db AND names.k = lower(regexp_replace(req.container, '^\s+|\s+$', '', 'g'))),
s AS (SELECT db, dbid, snap_id, min(end_interval_time) AS min_end, max(end_interval_time) AS max_end
      FROM snapshots GROUP BY ALL),
b AS (SELECT r.request_id, r.period, min(s.snap_id) AS begin_snap
      FROM r JOIN s ON s.db = r.db AND s.dbid = r.dbid AND s.max_end >= r.t GROUP BY ALL)
SELECT r.request_id, r.period, r.db, r.dbid, b.begin_snap,
       CASE WHEN e.snap_id IS NOT NULL THEN b.begin_snap + r.n END AS end_snap,
       bs.min_end AS begin_end, e.min_end AS end_end,
       CASE WHEN r.dbid IS NULL THEN 'no_container' WHEN b.begin_snap IS NULL THEN 'no_begin'
            WHEN e.snap_id IS NULL THEN 'no_end' ELSE 'ok' END AS status
FROM r LEFT JOIN b USING (request_id, period)
LEFT JOIN s bs ON bs.db = r.db AND bs.dbid = r.dbid AND bs.snap_id = b.begin_snap
LEFT JOIN s e ON e.db = r.db AND e.dbid = r.dbid AND e.snap_id = b.begin_snap + r.n
