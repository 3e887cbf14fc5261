SELECT d.db, d.dbid, con_id, sql_id, plan_hash_value, s.day,
  sum(coalesce(executions_delta, 0)) AS executions, sum(coalesce(rows_processed_delta, 0)) AS rows_processed,
  sum(coalesce(elapsed_time_delta, 0)) / 1e6 AS elapsed_sec, sum(coalesce(cpu_time_delta, 0)) / 1e6 AS cpu_sec,
  sum(coalesce(buffer_gets_delta, 0)) AS buffer_gets, count(DISTINCT d.snap_id) AS snapshots, count(DISTINCT d.inst_id) AS instances
FROM (SELECT DISTINCT * FROM sql_stat_deltas) d
JOIN (SELECT DISTINCT db, dbid, inst_id, snap_id, CAST(end_interval_time AS DATE) AS day FROM snapshots WHERE end_interval_time IS NOT NULL) s
  ON d.db = s.db AND d.dbid = s.dbid AND d.inst_id = s.inst_id AND d.snap_id = s.snap_id
GROUP BY ALL
