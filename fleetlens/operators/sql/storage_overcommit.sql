WITH f AS (
  SELECT DISTINCT *, CASE WHEN file_name LIKE '+%' THEN 'group' ELSE 'mount' END AS kind,
    CASE WHEN file_name LIKE '+%' THEN split_part(substr(file_name, 2), '/', 1)
         ELSE array_to_string(string_split(file_name, '/')[1:2], '/') END AS volume
  FROM storage_files WHERE captured_at <= TIMESTAMP '2024-04-01'),
sizes AS (SELECT db, kind, volume, max(used) * 1.1::DOUBLE AS size
          FROM (SELECT db, kind, volume, captured_at, sum(bytes)::DOUBLE AS used FROM f GROUP BY ALL) GROUP BY ALL),
newest AS (SELECT * FROM f WHERE captured_at = (SELECT max(captured_at) FROM f AS g WHERE g.db = f.db)),
last AS (
  SELECT db, kind, volume, count(*) AS files, sum(bytes)::DOUBLE AS used,
    coalesce(sum(maxbytes - bytes) FILTER (autoextensible = 'YES' AND maxbytes > bytes), 0)::DOUBLE / 1048576 AS growth_mb
  FROM newest GROUP BY ALL)
SELECT l.db, l.kind, l.volume, files, (size - used) / 1048576 AS free_mb, growth_mb, growth_mb > (size - used) / 1048576 AS overcommitted
FROM last l JOIN sizes s ON l.db = s.db AND l.kind = s.kind AND l.volume IS NOT DISTINCT FROM s.volume
