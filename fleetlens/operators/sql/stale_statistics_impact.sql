WITH parts AS (SELECT DISTINCT db, con_id, sql_id, plan_hash_value, string_split(line, '|') AS p FROM history_plans),
reads AS (
  SELECT DISTINCT db, con_id, sql_id, plan_hash_value, trim(p[-2]) AS table_name
  FROM parts WHERE len(p) >= 4 AND p[-1] = '' AND trim(p[-3]) LIKE 'TABLE ACCESS%' AND trim(p[-2]) <> ''),
analyzed AS (
  SELECT db, con_id, max(log_date) AS analyzed_at FROM job_runs
  WHERE status = 'SUCCEEDED' AND upper(job_name) = 'GATHER_STATS_NIGHTLY' AND log_date <= TIMESTAMP '2024-04-01' GROUP BY ALL)
SELECT r.db, r.con_id, r.table_name, any_value(a.analyzed_at) AS analyzed_at,
  coalesce(any_value(a.analyzed_at) < TIMESTAMP '2024-04-01' - INTERVAL 7 DAY, true) AS stale,
  count(DISTINCT d.sql_id) AS statements, coalesce(sum(d.elapsed_time_delta), 0) / 1e6 AS elapsed_sec
FROM reads r
LEFT JOIN (SELECT DISTINCT * FROM sql_stat_deltas) d
  ON r.db = d.db AND r.con_id = d.con_id AND r.sql_id = d.sql_id AND r.plan_hash_value = d.plan_hash_value
LEFT JOIN analyzed a ON r.db = a.db AND r.con_id = a.con_id
GROUP BY r.db, r.con_id, r.table_name
