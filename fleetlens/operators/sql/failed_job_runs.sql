-- Failed runs in the three days up to 2024-04-01.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM job_runs)
           QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY collected_at DESC) = 1)
SELECT log_id, db, con_id, owner, job_name, status, log_date, run_sec, error_no, additional_info
FROM c WHERE status = 'FAILED' AND log_date > TIMESTAMP '2024-03-29 00:00:00'
  AND log_date <= TIMESTAMP '2024-04-01 00:00:00'
