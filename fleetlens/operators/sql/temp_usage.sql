-- Session temp use per capture and tablespace against the latest storage capture's files.
WITH s AS (SELECT DISTINCT db, captured_at, inst_id, sid, temp_tablespace, temp_blocks FROM session_samples
           WHERE temp_blocks IS NOT NULL),
u AS (SELECT db, captured_at, temp_tablespace, sum(temp_blocks)::HUGEINT AS blocks FROM s GROUP BY ALL),
caps AS (SELECT DISTINCT db, captured_at AS cap FROM storage_files),
m AS (SELECT u.*, caps.cap FROM u ASOF LEFT JOIN caps ON u.db = caps.db AND u.captured_at >= caps.cap),
f AS (SELECT db, captured_at AS cap, tablespace_name, sum(bytes)::HUGEINT AS total, max(block_size) AS bs
      FROM (SELECT DISTINCT * FROM storage_files) WHERE file_type = 'TEMP' GROUP BY ALL),
j AS (SELECT m.*, f.total, m.blocks * coalesce(f.bs, 8192) AS used FROM m LEFT JOIN f
      ON f.db = m.db AND f.cap = m.cap AND f.tablespace_name = m.temp_tablespace)
SELECT db, captured_at, temp_tablespace,
       CASE WHEN total IS NOT NULL THEN CAST((200 * total + 1048576) // 2097152 AS DOUBLE) / 100 END AS total_mb,
       CAST((200 * used + 1048576) // 2097152 AS DOUBLE) / 100 AS used_mb,
       CASE WHEN total IS NOT NULL THEN sign(total - used) * CAST((200 * abs(total - used) + 1048576) // 2097152 AS DOUBLE) / 100 END AS free_mb
FROM j
