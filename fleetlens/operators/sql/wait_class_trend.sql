-- Hourly average active sessions per database and wait class.
WITH s AS (SELECT DISTINCT * FROM session_samples),
c AS (SELECT db, date_trunc('hour', captured_at) AS hour, count(DISTINCT captured_at) AS captures
      FROM s GROUP BY ALL),
a AS (SELECT db, date_trunc('hour', captured_at) AS hour, wait_class, count(*) AS samples
      FROM s WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class IS NOT NULL
               AND wait_class <> 'Idle' GROUP BY ALL)
SELECT db, hour, wait_class, samples, captures,
       CAST((200 * samples::HUGEINT + captures) // (2 * captures) AS DOUBLE) / 100 AS avg_active
FROM a JOIN c USING (db, hour)
