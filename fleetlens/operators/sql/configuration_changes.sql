WITH items AS (
  UNPIVOT (SELECT db, 'instance' AS kind, inst_id, CAST(NULL AS BIGINT) AS con_id, captured_at,
      coalesce(database_role, chr(1)) AS database_role, coalesce(open_mode, chr(1)) AS open_mode, coalesce(log_mode, chr(1)) AS log_mode,
      coalesce(flashback_on, chr(1)) AS flashback_on, coalesce(logins, chr(1)) AS logins FROM instance_states)
  ON database_role, open_mode, log_mode, flashback_on, logins INTO NAME item VALUE value),
every AS (
  SELECT db, kind, inst_id, con_id, item, captured_at, nullif(value, chr(1)) AS value FROM items
  UNION ALL SELECT db, 'container', inst_id, con_id, name, captured_at, open_mode FROM container_states
  UNION ALL SELECT db, 'file', NULL, con_id, file_name, captured_at, CAST(maxbytes AS VARCHAR) FROM storage_files),
seen AS (SELECT db, kind, inst_id, con_id, item, captured_at, min(value) AS value FROM every GROUP BY ALL),
captures AS (
  SELECT db, kind, inst_id, captured_at, lag(captured_at) OVER (PARTITION BY db, kind, inst_id ORDER BY captured_at) AS previous_at
  FROM (SELECT DISTINCT db, kind, inst_id, captured_at FROM seen)),
later AS (
  SELECT s.*, c.previous_at FROM seen s JOIN captures c
  ON s.db = c.db AND s.kind = c.kind AND s.inst_id IS NOT DISTINCT FROM c.inst_id AND s.captured_at = c.captured_at WHERE c.previous_at IS NOT NULL),
earlier AS (
  SELECT s.db, s.kind, s.inst_id, s.con_id, s.item, s.value, c.captured_at, c.previous_at FROM seen s JOIN captures c
  ON s.db = c.db AND s.kind = c.kind AND s.inst_id IS NOT DISTINCT FROM c.inst_id AND s.captured_at = c.previous_at)
SELECT coalesce(n.db, o.db) AS db, coalesce(n.kind, o.kind) AS kind, coalesce(n.inst_id, o.inst_id) AS inst_id, coalesce(n.con_id, o.con_id) AS con_id,
  coalesce(n.item, o.item) AS item, coalesce(n.captured_at, o.captured_at) AS captured_at, coalesce(n.previous_at, o.previous_at) AS previous_at,
  CASE WHEN o.db IS NULL THEN 'added' WHEN n.db IS NULL THEN 'removed' ELSE 'changed' END AS change, o.value AS old_value, n.value AS new_value
FROM later n FULL JOIN earlier o
ON n.db = o.db AND n.kind = o.kind AND coalesce(n.inst_id, -1) = coalesce(o.inst_id, -1) AND coalesce(n.con_id, -1) = coalesce(o.con_id, -1)
  AND n.item = o.item AND n.captured_at = o.captured_at
WHERE o.db IS NULL OR n.db IS NULL OR n.value IS DISTINCT FROM o.value
