-- Permanent and undo tablespace usage per capture.
WITH f AS (SELECT DISTINCT * FROM storage_files
           WHERE file_type = 'DATA'
             AND NOT (coalesce(extent_management = 'LOCAL', false) AND coalesce(contents = 'TEMPORARY', false))),
t AS (SELECT db, captured_at, con_id, tablespace_name,
             sum(bytes)::HUGEINT AS alloc, sum(coalesce(free_bytes, 0))::HUGEINT AS free,
             sum(CASE WHEN autoextensible = 'YES' THEN maxbytes ELSE bytes END)::HUGEINT AS maxb,
             count(DISTINCT file_id) AS files
      FROM f GROUP BY ALL)
SELECT db, captured_at, con_id, tablespace_name,
       CAST((200 * alloc + 1048576) // 2097152 AS DOUBLE) / 100 AS allocated_mb,
       sign(alloc - free) * CAST((200 * abs(alloc - free) + 1048576) // 2097152 AS DOUBLE) / 100 AS used_mb,
       CAST((200 * free + 1048576) // 2097152 AS DOUBLE) / 100 AS free_mb,
       CAST((200 * maxb + 1048576) // 2097152 AS DOUBLE) / 100 AS max_mb,
       CASE WHEN alloc <> 0 THEN sign(alloc - free) * CAST((20000 * abs(alloc - free) + alloc) // (2 * alloc) AS DOUBLE) / 100 END AS pct_used,
       CASE WHEN maxb <> 0 THEN sign(alloc - free) * CAST((20000 * abs(alloc - free) + maxb) // (2 * maxb) AS DOUBLE) / 100 END AS pct_max,
       files
FROM t
