-- Missing snapshot ids per database, container and instance.
WITH s AS (SELECT DISTINCT * FROM snapshots),
n AS (SELECT *, lead(snap_id) OVER w AS nxt, lead(begin_interval_time) OVER w AS nxt_begin
      FROM s WINDOW w AS (PARTITION BY db, dbid, inst_id ORDER BY snap_id))
SELECT db, dbid, inst_id, snap_id + 1 AS first_missing, nxt - 1 AS last_missing, nxt - snap_id - 1 AS missing,
       end_interval_time AS gap_start, nxt_begin AS gap_end
FROM n WHERE nxt > snap_id + 1
