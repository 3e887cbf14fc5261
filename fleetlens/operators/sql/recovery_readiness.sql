WITH dbs AS (SELECT DISTINCT db FROM instance_states WHERE captured_at <= TIMESTAMP '2024-04-01'),
copies AS (
  SELECT * FROM backup_jobs WHERE start_time <= TIMESTAMP '2024-04-01'
  QUALIFY row_number() OVER (PARTITION BY db, session_recid, session_stamp ORDER BY collected_at DESC) = 1),
backups AS (
  SELECT db, round(epoch_us(TIMESTAMP '2024-04-01') / 3.6e9 - epoch_us(max(start_time)) / 3.6e9, 2) AS hours_since_backup
  FROM copies WHERE status = 'COMPLETED' AND input_type IN ('DB FULL', 'DB INCR') GROUP BY db),
reach AS (
  SELECT db, min(epoch_us(captured_at) - epoch_us(oldest_flashback_time)) / 3.6e9 AS flashback_hours, max(retention_target) / 60 AS target_hours
  FROM flashback_log f
  WHERE captured_at = (SELECT max(captured_at) FROM flashback_log n WHERE n.db = f.db AND n.captured_at <= TIMESTAMP '2024-04-01') GROUP BY db),
threads AS (
  SELECT db, thread_no, max(sequence_no) FILTER (dest_id = 1 AND archived = 'YES') AS archived, max(sequence_no) FILTER (dest_id = 2 AND applied = 'YES') AS applied
  FROM archived_logs GROUP BY ALL),
gaps AS (SELECT db, max(archived - applied) AS standby_gap FROM threads GROUP BY db)
SELECT db, hours_since_backup, flashback_hours, target_hours, flashback_hours >= target_hours AS target_met, standby_gap
FROM dbs LEFT JOIN backups USING (db) LEFT JOIN reach USING (db) LEFT JOIN gaps USING (db)
