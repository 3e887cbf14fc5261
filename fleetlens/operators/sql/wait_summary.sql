-- Non-idle waits per capture, instance, event and class.
SELECT db, captured_at, inst_id, event, wait_class,
       CAST(sum(seconds_in_wait) AS BIGINT) AS seconds_in_wait,
       CAST(sum(wait_time) AS BIGINT) AS wait_time,
       count(*) AS sessions
FROM (SELECT DISTINCT * FROM session_samples) s
WHERE wait_class IS NOT NULL AND wait_class <> 'Idle'
GROUP BY ALL
