-- Daily busiest-instance share of active sessions.
WITH s AS (SELECT DISTINCT * FROM session_samples),
i AS (SELECT db, CAST(captured_at AS DATE) AS day, inst_id,
             count(*) FILTER (WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class IS NOT NULL
                                    AND wait_class <> 'Idle') AS samples
      FROM s GROUP BY ALL),
d AS (SELECT db, day, count(*) AS instances, CAST(sum(samples) AS BIGINT) AS samples,
             arg_max(inst_id, (samples, -inst_id)) AS busiest_inst,
             max(samples) AS top
      FROM i GROUP BY ALL)
SELECT db, day, instances, samples, busiest_inst,
       CASE WHEN samples > 0 THEN CAST((200 * (top * 100)::HUGEINT + samples) // (2 * samples) AS DOUBLE) / 100 END AS busiest_pct
FROM d WHERE instances >= 2
