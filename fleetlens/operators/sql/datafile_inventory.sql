-- Data and temp files per capture plus a total row.
WITH f AS (SELECT DISTINCT * FROM storage_files)
SELECT db, captured_at, file_type, file_id, con_id, tablespace_name, file_name, status, autoextensible,
       CAST((200 * bytes::HUGEINT + 1048576) // 2097152 AS DOUBLE) / 100 AS size_mb, false AS is_total
FROM f
UNION ALL
SELECT db, captured_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       CAST((200 * sum(bytes)::HUGEINT + 1048576) // 2097152 AS DOUBLE) / 100, true
FROM f GROUP BY db, captured_at
