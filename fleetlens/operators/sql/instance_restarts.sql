-- Instance restarts from changes of startup time.
WITH s AS (SELECT db, inst_id, startup_time, min(captured_at) AS first_seen
           FROM instance_states GROUP BY ALL),
l AS (SELECT *, lag(startup_time) OVER (PARTITION BY db, inst_id ORDER BY startup_time) AS previous_startup FROM s)
SELECT db, inst_id, startup_time, previous_startup,
       date_diff('second', previous_startup, startup_time) AS uptime_before_s, first_seen
FROM l WHERE previous_startup IS NOT NULL
