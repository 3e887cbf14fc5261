-- Sampled activity per ASH request, instance and event.
WITH req AS (
  SELECT request_id, db, begin_time, end_time, lower(regexp_replace(container, '^\s+|\s+$', '', 'g')) AS k,
         list_filter(list_transform(string_split(regexp_replace(instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS li
  FROM report_requests WHERE kind = 'ASH'),
names AS (SELECT db, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, min(con_id) AS con_id
          FROM container_states GROUP BY ALL),
r AS (SELECT req.*, CASE WHEN len(li) > 0 THEN li END AS lst, names.con_id,
             CASE WHEN req.k = 'cdb$root' THEN NULL ELSE names.con_id END AS want
      FROM req JOIN names USING (db, k)),
s AS (SELECT DISTINCT * FROM session_samples),
x AS (SELECT r.request_id, r.want, s.* FROM r JOIN s ON s.db = r.db AND s.captured_at >= r.begin_time
        AND s.captured_at < r.end_time AND (r.lst IS NULL OR list_contains(r.lst, s.inst_id))),
c AS (SELECT request_id, inst_id, count(DISTINCT captured_at) AS captures FROM x GROUP BY ALL),
a AS (SELECT request_id, inst_id, event, count(*) AS samples FROM x
      WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class IS NOT NULL AND wait_class <> 'Idle'
        AND (want IS NULL OR con_id = want) GROUP BY ALL),
t AS (SELECT *, sum(samples) OVER (PARTITION BY request_id, inst_id) AS total FROM a)
SELECT request_id, inst_id, event, samples,
       CAST((20000 * samples::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 AS pct_activity,
       CAST((200 * samples::HUGEINT + captures) // (2 * captures) AS DOUBLE) / 100 AS avg_active
FROM t JOIN c USING (request_id, inst_id)
