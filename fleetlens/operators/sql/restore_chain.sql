WITH copies AS (
  SELECT * FROM backup_jobs QUALIFY row_number() OVER (PARTITION BY db, session_recid, session_stamp ORDER BY collected_at DESC) = 1),
usable AS (SELECT * FROM copies WHERE status = 'COMPLETED' AND end_time <= TIMESTAMP '2024-04-01'),
base AS (
  SELECT * FROM usable WHERE input_type = 'DB FULL'
  QUALIFY row_number() OVER (PARTITION BY db ORDER BY start_time DESC, session_recid DESC, session_stamp DESC) = 1),
increments AS (SELECT u.* FROM usable u JOIN base b ON u.db = b.db AND u.start_time > b.start_time WHERE u.input_type = 'DB INCR'),
since AS (SELECT b.db, coalesce(max(i.start_time), any_value(b.start_time)) AS start_time FROM base b LEFT JOIN increments i ON b.db = i.db GROUP BY b.db),
chain AS (
  SELECT *, 'full' AS step FROM base
  UNION ALL SELECT *, 'incremental' FROM increments
  UNION ALL SELECT u.*, 'archivelog' FROM usable u JOIN since s ON u.db = s.db AND u.start_time >= s.start_time WHERE u.input_type = 'ARCHIVELOG')
SELECT db, session_recid, session_stamp, step, start_time, end_time, output_bytes FROM chain
