WITH backups AS (
  SELECT DISTINCT db, session_recid, session_stamp, start_time, end_time
  FROM (SELECT *, max(collected_at) OVER (PARTITION BY db, session_recid, session_stamp) AS newest FROM backup_jobs)
  WHERE collected_at = newest AND input_type = 'DB FULL' AND status = 'COMPLETED' AND end_time IS NOT NULL),
logs AS (
  SELECT db, thread_no, sequence_no, max(completion_time) AS time
  FROM archived_logs WHERE dest_id = 1 AND archived = 'YES' AND completion_time IS NOT NULL GROUP BY ALL),
chains AS (SELECT *, sequence_no - row_number() OVER (PARTITION BY db, thread_no ORDER BY sequence_no) AS chain FROM logs),
begins AS (
  SELECT b.db, session_recid, session_stamp, thread_no, coalesce(max(sequence_no) FILTER (l.time < b.start_time), min(sequence_no)) AS sequence_no
  FROM backups b JOIN logs l ON b.db = l.db GROUP BY ALL),
reached AS (
  SELECT s.db, session_recid, session_stamp, s.thread_no, arg_max(e.time, e.sequence_no) AS time
  FROM begins s JOIN chains c ON s.db = c.db AND s.thread_no = c.thread_no AND s.sequence_no = c.sequence_no
  JOIN chains e ON e.db = c.db AND e.thread_no = c.thread_no AND e.chain = c.chain GROUP BY ALL),
ends AS (SELECT db, session_recid, session_stamp, min(time) AS time FROM reached GROUP BY ALL)
SELECT b.db, b.session_recid, b.session_stamp, end_time AS restorable_from,
  CASE WHEN e.db IS NULL THEN end_time WHEN e.time >= end_time THEN e.time END AS restorable_until
FROM backups b LEFT JOIN ends e ON b.db = e.db AND b.session_recid = e.session_recid AND b.session_stamp = e.session_stamp
