-- Non-archive-log backups started after midnight seven days before 2024-04-01.
WITH j AS (SELECT DISTINCT * FROM backup_jobs),
c AS (SELECT * FROM j QUALIFY row_number() OVER (PARTITION BY db, session_recid, session_stamp
                                                 ORDER BY collected_at DESC, (end_time IS NULL)) = 1)
SELECT db, session_recid, session_stamp, input_type, dayname(start_time) AS weekday, start_time,
       end_time, time_taken_display, status,
       CAST((200 * output_bytes::HUGEINT + 1048576) // 2097152 AS DOUBLE) / 100 AS output_mb
FROM c
WHERE input_type <> 'ARCHIVELOG' AND start_time > TIMESTAMP '2024-03-25 00:00:00'
  AND start_time <= TIMESTAMP '2024-04-01 00:00:00'
