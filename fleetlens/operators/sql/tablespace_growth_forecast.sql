-- Least-squares growth of used MB per day per tablespace and days until its maximum.
WITH f AS (SELECT DISTINCT * FROM storage_files WHERE file_type = 'DATA'
           AND NOT (coalesce(extent_management = 'LOCAL', false) AND coalesce(contents = 'TEMPORARY', false))),
t AS (SELECT db, captured_at, con_id, tablespace_name, sum(bytes) - sum(coalesce(free_bytes, 0)) AS used,
             sum(CASE WHEN autoextensible = 'YES' THEN maxbytes ELSE bytes END) AS maxb FROM f GROUP BY ALL),
p AS (SELECT *, date_diff('microsecond', TIMESTAMP '2024-03-04 00:00:00', captured_at) / 86400e6 AS x,
             used / 1048576.0 AS y, maxb / 1048576.0 AS m FROM t),
g AS (SELECT db, con_id, tablespace_name, count(*) AS captures, regr_slope(y, x) AS slope,
             arg_max(y, captured_at) AS last_y, arg_max(m, captured_at) AS last_m
      FROM p GROUP BY ALL HAVING count(*) >= 2)
SELECT db, con_id, tablespace_name, captures, slope AS slope_mb_per_day, last_y AS last_used_mb, last_m AS max_mb,
       CASE WHEN last_y >= last_m THEN 0.0 WHEN slope > 0 THEN (last_m - last_y) / slope END AS days_to_full
FROM g
