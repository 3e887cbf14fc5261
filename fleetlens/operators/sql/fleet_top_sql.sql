-- The 50 statements with most elapsed time across the fleet.
WITH d AS (SELECT DISTINCT * FROM sql_stat_deltas),
g AS (SELECT sql_id, sum(elapsed_time_delta) AS el, CAST(sum(executions_delta) AS BIGINT) AS executions,
             count(DISTINCT db) AS databases FROM d GROUP BY sql_id)
SELECT CAST(row_number() OVER (ORDER BY el DESC NULLS LAST, sql_id) AS INTEGER) AS rank, sql_id,
       el / 1e6 AS elapsed_sec, executions, databases
FROM g ORDER BY el DESC NULLS LAST, sql_id LIMIT 50
