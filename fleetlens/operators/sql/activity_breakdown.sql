WITH containers AS (
  SELECT db, lower(trim(name, E' \t\n\r')) AS name_key, min(con_id) AS con_id FROM container_states GROUP BY ALL),
asked AS (
  SELECT r.*, c.con_id, c.name_key FROM report_requests r JOIN containers c ON r.db = c.db AND lower(trim(r.container, E' \t\n\r')) = c.name_key WHERE r.kind = 'ASH'),
pairs AS (
  SELECT a.request_id, a.name_key, a.con_id AS want_con, s.* FROM asked a JOIN (SELECT DISTINCT * FROM session_samples) s
  ON s.db = a.db AND s.captured_at >= a.begin_time AND s.captured_at < a.end_time
    AND (a.instances IS NULL OR list_contains(string_split(replace(a.instances, ' ', ''), ','), CAST(s.inst_id AS VARCHAR)))),
captures AS (SELECT request_id, inst_id, count(DISTINCT captured_at) AS captures FROM pairs GROUP BY ALL),
active AS (
  SELECT * FROM pairs WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class IS NOT NULL AND wait_class <> 'Idle'
    AND (name_key = 'cdb$root' OR con_id = want_con)),
each AS (
  SELECT request_id, inst_id, 'sql_id' AS dimension, sql_id AS value FROM active
  UNION ALL SELECT request_id, inst_id, 'wait_class', wait_class FROM active
  UNION ALL SELECT request_id, inst_id, 'module', module FROM active
  UNION ALL SELECT request_id, inst_id, 'username', username FROM active),
counted AS (
  SELECT request_id, inst_id, dimension, CASE WHEN regexp_matches(value, '\S') THEN value END AS value, count(*) AS samples FROM each GROUP BY ALL)
SELECT request_id, inst_id, dimension, value, samples,
  100.0 * samples / sum(samples) OVER (PARTITION BY request_id, inst_id, dimension) AS pct_activity, samples / captures AS avg_active
FROM counted JOIN captures USING (request_id, inst_id)
