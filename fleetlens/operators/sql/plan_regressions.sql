-- Statements whose newest plan is slower per execution than their best plan.
WITH d AS (SELECT DISTINCT * FROM sql_stat_deltas),
p AS (SELECT db, dbid, sql_id, plan_hash_value, sum(executions_delta)::HUGEINT AS ex, sum(elapsed_time_delta)::HUGEINT AS el
      FROM d GROUP BY ALL HAVING sum(executions_delta) > 0),
b AS (SELECT db, dbid, sql_id, count(*) AS n, arg_min(plan_hash_value, (el / 1e6 / ex, plan_hash_value)) AS best
      FROM p GROUP BY ALL HAVING count(*) >= 2),
l AS (SELECT db, dbid, sql_id, arg_max(plan_hash_value, (snap_id, executions_delta, -plan_hash_value)) AS latest
      FROM d WHERE executions_delta > 0 GROUP BY ALL)
SELECT b.db, b.dbid, b.sql_id, b.best AS best_plan,
       CAST((2000000 * pb.el + pb.ex * 1000000) // (2 * pb.ex * 1000000) AS DOUBLE) / 1000000 AS best_per_exec_sec,
       l.latest AS latest_plan,
       CAST((2000000 * pl.el + pl.ex * 1000000) // (2 * pl.ex * 1000000) AS DOUBLE) / 1000000 AS latest_per_exec_sec,
       CASE WHEN pb.el <> 0 THEN CAST((200 * pl.el * pb.ex + pl.ex * pb.el) // (2 * pl.ex * pb.el) AS DOUBLE) / 100 END AS ratio
FROM b JOIN l USING (db, dbid, sql_id)
JOIN p pb ON pb.db = b.db AND pb.dbid = b.dbid AND pb.sql_id = b.sql_id AND pb.plan_hash_value = b.best
JOIN p pl ON pl.db = b.db AND pl.dbid = b.dbid AND pl.sql_id = b.sql_id AND pl.plan_hash_value = l.latest
WHERE l.latest <> b.best
