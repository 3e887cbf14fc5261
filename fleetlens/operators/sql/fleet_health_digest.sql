-- Daily health digest per database.
WITH sw AS (SELECT db, CAST(first_time AS DATE) AS day,
                   count(DISTINCT CASE WHEN thread_no = inst_id THEN (thread_no, sequence_no) END) AS switches
            FROM log_switches GROUP BY ALL),
bj AS (SELECT * FROM (SELECT DISTINCT * FROM backup_jobs)
       QUALIFY rank() OVER (PARTITION BY db, session_recid, session_stamp ORDER BY collected_at DESC) = 1),
bk AS (SELECT db, CAST(start_time AS DATE) AS day,
              count(DISTINCT CASE WHEN status = 'FAILED' OR status LIKE '%ERRORS%' THEN (session_recid, session_stamp) END) AS failed_backups
       FROM bj GROUP BY ALL),
bd AS (SELECT DISTINCT db, CAST(start_time AS DATE) AS day FROM backup_jobs),
jr AS (SELECT db, CAST(log_date AS DATE) AS day, count(DISTINCT CASE WHEN status = 'FAILED' THEN log_id END) AS failed_runs
       FROM job_runs GROUP BY ALL),
ss AS (SELECT db, CAST(captured_at AS DATE) AS day,
              count(DISTINCT CASE WHEN blocking_session IS NOT NULL THEN (captured_at, inst_id, sid) END) AS blocked_samples
       FROM session_samples GROUP BY ALL),
f AS (SELECT DISTINCT db, captured_at, con_id, file_type, file_id, tablespace_name, bytes, free_bytes FROM storage_files
      WHERE file_type = 'DATA' AND contents IN ('PERMANENT', 'UNDO')),
ts AS (SELECT db, captured_at, con_id, tablespace_name, sum(bytes)::HUGEINT AS b, sum(coalesce(free_bytes, 0))::HUGEINT AS fr
       FROM f GROUP BY ALL),
st AS (SELECT db, CAST(captured_at AS DATE) AS day,
              max(CASE WHEN b <> 0 THEN sign(b - fr) * CAST((20000 * abs(b - fr) + b) // (2 * b) AS DOUBLE) / 100 END) AS max_pct_used
       FROM ts GROUP BY ALL),
sd AS (SELECT DISTINCT db, CAST(captured_at AS DATE) AS day FROM storage_files),
days AS (SELECT db, day FROM sw UNION SELECT db, day FROM bd UNION SELECT db, day FROM jr
         UNION SELECT db, day FROM ss UNION SELECT db, day FROM sd)
SELECT days.db, days.day, coalesce(sw.switches, 0) AS switches, coalesce(bk.failed_backups, 0) AS failed_backups,
       coalesce(jr.failed_runs, 0) AS failed_runs, coalesce(ss.blocked_samples, 0) AS blocked_samples, st.max_pct_used
FROM days LEFT JOIN sw USING (db, day) LEFT JOIN bk USING (db, day) LEFT JOIN jr USING (db, day)
LEFT JOIN ss USING (db, day) LEFT JOIN st USING (db, day)
