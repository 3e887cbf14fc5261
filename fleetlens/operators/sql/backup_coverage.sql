-- Newest backups per database and recent failures, as of 2024-04-01.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM backup_jobs)
           WHERE start_time <= TIMESTAMP '2024-04-01 00:00:00'
           QUALIFY row_number() OVER (PARTITION BY db, session_recid, session_stamp ORDER BY collected_at DESC) = 1),
g AS (SELECT db,
             max(start_time) FILTER (WHERE status = 'COMPLETED' AND input_type = 'DB FULL') AS last_full,
             max(start_time) FILTER (WHERE status = 'COMPLETED' AND input_type = 'DB INCR') AS last_incr,
             max(start_time) FILTER (WHERE status = 'COMPLETED' AND input_type = 'ARCHIVELOG') AS last_arch,
             count(*) FILTER (WHERE (status = 'FAILED' OR status LIKE '%ERRORS%')
                              AND start_time > TIMESTAMP '2024-03-25 00:00:00') AS failed_7d
      FROM c GROUP BY db)
SELECT db, last_full, last_incr, last_arch,
       CASE WHEN greatest(last_full, last_incr) IS NOT NULL THEN
         CAST((200 * date_diff('microsecond', greatest(last_full, last_incr), TIMESTAMP '2024-04-01 00:00:00')::HUGEINT + 3600000000)
              // 7200000000 AS DOUBLE) / 100 END AS hours_since_db_backup,
       failed_7d
FROM g
