WITH per_plan AS (
  SELECT db, dbid, sql_id, plan_hash_value, sum(elapsed_time_delta) / 1e6 / sum(executions_delta) AS per_exec
  FROM (SELECT DISTINCT * FROM sql_stat_deltas) GROUP BY ALL HAVING sum(executions_delta) > 0),
best AS (
  SELECT db, dbid, sql_id, plan_hash_value AS best_plan FROM per_plan
  QUALIFY row_number() OVER (PARTITION BY db, dbid, sql_id ORDER BY per_exec, plan_hash_value) = 1),
latest AS (
  SELECT db, dbid, sql_id, plan_hash_value AS latest_plan FROM (SELECT DISTINCT * FROM sql_stat_deltas) WHERE executions_delta > 0
  QUALIFY row_number() OVER (PARTITION BY db, dbid, sql_id ORDER BY snap_id DESC, executions_delta DESC, plan_hash_value) = 1),
moved AS (SELECT * FROM best JOIN latest USING (db, dbid, sql_id) WHERE best_plan <> latest_plan),
lines AS (
  SELECT db, sql_id, plan_hash_value, regexp_replace(line, '\s+$', '') AS line, min(line_no) AS line_no
  FROM (SELECT * FROM cursor_plans UNION ALL SELECT * FROM history_plans) GROUP BY ALL),
texts AS (SELECT DISTINCT db, sql_id, plan_hash_value FROM lines),
stored AS (
  SELECT m.* FROM moved m
  JOIN texts b ON (b.db, b.sql_id, b.plan_hash_value) = (m.db, m.sql_id, m.best_plan)
  JOIN texts l ON (l.db, l.sql_id, l.plan_hash_value) = (m.db, m.sql_id, m.latest_plan)),
sides AS (
  SELECT db, dbid, sql_id, 'best' AS plan, best_plan AS plan_hash_value, latest_plan AS other FROM stored
  UNION ALL SELECT db, dbid, sql_id, 'latest', latest_plan, best_plan FROM stored)
SELECT s.db, s.dbid, s.sql_id, l.line, s.plan, s.plan_hash_value, l.line_no
FROM sides s JOIN lines l USING (db, sql_id, plan_hash_value)
WHERE NOT EXISTS (
  SELECT 1 FROM lines o WHERE o.db = s.db AND o.sql_id = s.sql_id AND o.plan_hash_value = s.other AND o.line = l.line)
