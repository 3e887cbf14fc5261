WITH uses AS (
  SELECT d.db, d.dbid, d.sql_id, d.plan_hash_value, min(s.end_interval_time) AS first_use
  FROM sql_stat_deltas d JOIN snapshots s ON d.db = s.db AND d.dbid = s.dbid AND d.inst_id = s.inst_id AND d.snap_id = s.snap_id
  WHERE d.executions_delta > 0 GROUP BY ALL),
events AS (
  SELECT db, startup_time AS happened_at, 'restart' AS kind, CAST(inst_id AS VARCHAR) AS subject FROM {instance_restarts}
  UNION ALL SELECT db, captured_at, 'configuration', item FROM {configuration_changes}
  UNION ALL SELECT db, start_time, 'backup_failed', input_type FROM (
    SELECT DISTINCT db, session_recid, session_stamp, start_time, input_type, status
    FROM (SELECT *, max(collected_at) OVER (PARTITION BY db, session_recid, session_stamp) AS newest FROM backup_jobs) WHERE collected_at = newest)
  WHERE status = 'FAILED' OR status LIKE '%ERRORS%'
  UNION ALL SELECT db, log_date, 'job_failed', owner || '.' || job_name FROM (
    SELECT DISTINCT log_id, db, log_date, owner, job_name, status
    FROM (SELECT *, max(collected_at) OVER (PARTITION BY log_id) AS newest FROM job_runs) WHERE collected_at = newest)
  WHERE status = 'FAILED'
  UNION ALL SELECT db, first_use, 'new_plan', sql_id FROM uses
  QUALIFY first_use > min(first_use) OVER (PARTITION BY db, dbid, sql_id))
SELECT db, happened_at, kind, subject, count(*) AS events FROM events GROUP BY ALL
