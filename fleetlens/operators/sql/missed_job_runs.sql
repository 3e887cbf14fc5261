WITH times AS (SELECT DISTINCT db, con_id, owner, job_name, log_date FROM job_runs WHERE log_date <= TIMESTAMP '2024-04-01'),
gaps AS (SELECT *, epoch_us(log_date) - lag(epoch_us(log_date)) OVER (PARTITION BY db, con_id, owner, job_name ORDER BY log_date) AS gap FROM times)
SELECT db, con_id, owner, job_name, count(*) AS runs, max(log_date) AS last_run,
  (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(max(log_date))) / 3.6e9 AS hours_silent, max(gap) / 3.6e9 AS longest_gap_hours,
  count(*) >= 3 AND epoch_us(TIMESTAMP '2024-04-01') - epoch_us(max(log_date)) > max(gap) AS stopped
FROM gaps GROUP BY db, con_id, owner, job_name
