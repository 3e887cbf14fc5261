WITH rows_once AS (
  SELECT DISTINCT * FROM session_samples WHERE username IS NOT NULL AND cpu_used_centis IS NOT NULL),
used AS (
  SELECT *, lag(cpu_used_centis) OVER (PARTITION BY db, inst_id, sid, serial_no, logon_time ORDER BY captured_at) AS before FROM rows_once)
SELECT db, CAST(captured_at AS DATE) AS day, username,
  sum(CASE WHEN before IS NOT NULL THEN greatest(cpu_used_centis - before, 0)
      WHEN CAST(logon_time AS DATE) = CAST(captured_at AS DATE) THEN cpu_used_centis ELSE 0 END) / 100.0 AS cpu_sec,
  count(DISTINCT (inst_id, sid, serial_no, logon_time)) AS sessions
FROM used GROUP BY ALL
