-- Active sessions holding temp segments.
SELECT DISTINCT db, captured_at, inst_id, sid, serial_no, temp_tablespace AS tablespace,
       CAST((200 * (temp_blocks::HUGEINT * 8192) + 1048576) // 2097152 AS DOUBLE) / 100 AS temp_mb,
       coalesce(username, '(oracle)') AS username, program, status, sql_id, logon_time
FROM session_samples WHERE status = 'ACTIVE' AND temp_blocks IS NOT NULL
