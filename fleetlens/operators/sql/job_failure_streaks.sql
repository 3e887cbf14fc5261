-- Longest and current failure streak per scheduler job.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM job_runs)
           QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY collected_at DESC) = 1),
n AS (SELECT db, con_id, owner, job_name, log_date, log_id, status,
             coalesce(sum(CASE WHEN status = 'FAILED' THEN 0 ELSE 1 END) OVER (
               PARTITION BY db, con_id, owner, job_name ORDER BY log_date, log_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM c),
i AS (SELECT db, con_id, owner, job_name, before, count(*) AS len,
             min(log_date) AS s, max(log_date) AS e
      FROM n WHERE status = 'FAILED' GROUP BY ALL),
t AS (SELECT db, con_id, owner, job_name, count(*) FILTER (WHERE status <> 'FAILED') AS ok FROM c GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY db, con_id, owner, job_name ORDER BY len DESC, s) AS r FROM i)
SELECT b.db, b.con_id, b.owner, b.job_name, b.len AS longest_streak, b.s AS streak_start, b.e AS streak_end,
       coalesce((SELECT i.len FROM i WHERE i.db = b.db AND i.con_id = b.con_id AND i.owner = b.owner
                 AND i.job_name = b.job_name AND i.before = t.ok), 0) AS current_streak
FROM b JOIN t USING (db, con_id, owner, job_name) WHERE b.r = 1
