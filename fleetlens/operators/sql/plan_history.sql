-- Plan history of every statement per snapshot, instance and plan.
WITH d AS (SELECT DISTINCT * FROM sql_stat_deltas WHERE executions_delta > 0),
s AS (SELECT DISTINCT db, dbid, inst_id, snap_id, begin_interval_time FROM snapshots),
g AS (SELECT db, dbid, inst_id, snap_id, sql_id, plan_hash_value, begin_interval_time,
             sum(executions_delta)::HUGEINT AS ex, sum(rows_processed_delta) AS rows_processed,
             sum(elapsed_time_delta)::HUGEINT AS el, sum(buffer_gets_delta)::HUGEINT AS gets
      FROM d JOIN s USING (db, dbid, inst_id, snap_id) GROUP BY ALL)
SELECT db, dbid, inst_id, snap_id, sql_id, plan_hash_value, begin_interval_time,
       CAST(ex AS BIGINT) AS executions, CAST(rows_processed AS BIGINT) AS rows_processed,
       CAST((200 * el + ex * 1000000) // (2 * ex * 1000000) AS DOUBLE) / 100 AS elapsed_per_exec_sec,
       CAST((200 * gets + ex) // (2 * ex) AS DOUBLE) / 100 AS gets_per_exec
FROM g
