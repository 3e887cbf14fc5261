WITH sides AS (
  SELECT DISTINCT r.db, r.inst_id, r.startup_time, s.dbid, s.snap_id, s.end_interval_time <= r.startup_time AS earlier
  FROM {instance_restarts} r JOIN snapshots s ON r.db = s.db AND r.inst_id = s.inst_id
  WHERE (s.end_interval_time > r.startup_time - INTERVAL 7 DAY AND s.end_interval_time <= r.startup_time)
     OR (s.begin_interval_time >= r.startup_time AND s.begin_interval_time < r.startup_time + INTERVAL 7 DAY)),
sums AS (
  SELECT s.db, s.inst_id, s.startup_time, s.dbid, d.sql_id,
    sum(executions_delta) FILTER (earlier) AS runs_before, sum(executions_delta) FILTER (NOT earlier) AS runs_after,
    coalesce(sum(elapsed_time_delta) FILTER (earlier), 0) / 1e6 AS sec_before, coalesce(sum(elapsed_time_delta) FILTER (NOT earlier), 0) / 1e6 AS sec_after
  FROM sides s JOIN (SELECT DISTINCT * FROM sql_stat_deltas) d
    ON s.db = d.db AND s.dbid = d.dbid AND s.inst_id = d.inst_id AND s.snap_id = d.snap_id
  GROUP BY ALL)
SELECT db, inst_id, startup_time, dbid, sql_id, sec_before / runs_before AS before_sec, sec_after / runs_after AS after_sec,
  CASE WHEN sec_before <> 0 THEN (sec_after / runs_after) / (sec_before / runs_before) END AS ratio
FROM sums WHERE runs_before > 0 AND runs_after > 0
