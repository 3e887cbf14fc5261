-- Statements first seen in the seven days up to 2024-04-01.
WITH d AS (SELECT DISTINCT * FROM sql_stat_deltas),
s AS (SELECT DISTINCT db, dbid, inst_id, snap_id, begin_interval_time FROM snapshots
      WHERE begin_interval_time <= TIMESTAMP '2024-04-01 00:00:00'),
g AS (SELECT db, sql_id, min(begin_interval_time) AS first_seen,
             CAST(sum(executions_delta) AS BIGINT) AS executions,
             sum(elapsed_time_delta) / 1e6 AS elapsed_sec
      FROM d JOIN s USING (db, dbid, inst_id, snap_id) GROUP BY ALL)
SELECT * FROM g WHERE first_seen > TIMESTAMP '2024-03-25 00:00:00'
