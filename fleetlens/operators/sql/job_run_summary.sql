-- Runs, failures and run times per scheduler job.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM job_runs)
           QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY collected_at DESC) = 1),
g AS (SELECT db, con_id, owner, job_name, count(*) AS runs,
             count(*) FILTER (WHERE status = 'FAILED') AS failed,
             count(*) FILTER (WHERE status = 'STOPPED') AS stopped,
             sum(run_sec)::HUGEINT AS run_sum, count(run_sec) AS run_n, max(run_sec) AS max_run_sec,
             max(log_date) AS last_run, arg_max(status, (log_date, log_id)) AS last_status
      FROM c GROUP BY ALL)
SELECT db, con_id, owner, job_name, runs, failed, stopped,
       CAST((20000 * failed::HUGEINT + runs) // (2 * runs) AS DOUBLE) / 100 AS failure_pct,
       CASE WHEN run_n > 0 THEN sign(run_sum) * CAST((200 * abs(run_sum) + run_n) // (2 * run_n) AS DOUBLE) / 100 END AS avg_run_sec,
       max_run_sec, last_run, last_status
FROM g
