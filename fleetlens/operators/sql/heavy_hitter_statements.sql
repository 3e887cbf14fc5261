-- Statements in at least five percent of a database's samples.
WITH s AS (SELECT DISTINCT db, captured_at, inst_id, sid, sql_id FROM session_samples WHERE sql_id IS NOT NULL),
c AS (SELECT db, sql_id, count(*) AS samples_est FROM s GROUP BY ALL),
t AS (SELECT db, sum(samples_est) AS n FROM c GROUP BY db)
SELECT db, sql_id, samples_est FROM c JOIN t USING (db) WHERE samples_est * 100 >= n * 5
