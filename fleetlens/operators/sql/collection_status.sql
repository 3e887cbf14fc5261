WITH captures AS (
  SELECT DISTINCT * FROM (
    SELECT 'session_samples' AS view, db, captured_at FROM session_samples
    UNION ALL SELECT 'sql_cursors', db, captured_at FROM sql_cursors
    UNION ALL SELECT 'instance_states', db, captured_at FROM instance_states
    UNION ALL SELECT 'container_states', db, captured_at FROM container_states
    UNION ALL SELECT 'storage_files', db, captured_at FROM storage_files)
  WHERE captured_at <= TIMESTAMP '2024-04-01'),
gaps AS (SELECT *, epoch_us(captured_at) - lag(epoch_us(captured_at)) OVER (PARTITION BY db, view ORDER BY captured_at) AS gap FROM captures),
expected AS (
  SELECT db, view FROM (SELECT DISTINCT db FROM captures), (VALUES ('session_samples'), ('sql_cursors'), ('instance_states'), ('container_states'), ('storage_files')) v (view))
SELECT e.db, e.view, max(captured_at) AS last_capture, (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(max(captured_at))) / 3.6e9 AS hours_old,
  count(captured_at) AS captures, max(gap) / 3.6e9 AS longest_gap_hours
FROM expected e LEFT JOIN gaps g ON e.db = g.db AND e.view = g.view GROUP BY e.db, e.view
