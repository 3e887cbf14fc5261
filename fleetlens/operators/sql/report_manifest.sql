-- Documents of every resolved request: folder, file name and instance label.
WITH req AS (
  SELECT request_id, kind, db, container, begin_time AS t, 'a' AS period, fmt, sql_id,
         CASE WHEN kind = 'SQLRPT' THEN 1 ELSE coalesce(n_snaps, 1) END AS n,
         list_filter(list_transform(string_split(regexp_replace(instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS la,
         list_filter(list_transform(string_split(regexp_replace(instances_b, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS lb
  FROM report_requests WHERE kind <> 'ASH'
  UNION ALL
  SELECT request_id, kind, db, container, begin_time_b, 'b', fmt, sql_id, coalesce(n_snaps, 1),
         list_filter(list_transform(string_split(regexp_replace(instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL),
         list_filter(list_transform(string_split(regexp_replace(instances_b, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL)
  FROM report_requests WHERE kind IN ('AWR_DIFF', 'AWR_DIFF_GLOBAL')),
names AS (SELECT db, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, min(dbid) AS dbid,
                 arg_min(name, (dbid, con_id, name)) AS con FROM container_states GROUP BY ALL),
r AS (SELECT req.*, names.dbid, names.con, CASE WHEN len(la) > 0 THEN la END AS lst_a, CASE WHEN len(lb) > 0 THEN lb END AS lst_b
      FROM req JOIN names ON names.db = req.db AND names.k = lower(regexp_replace(req.container, '^\s+|\s+$', '', 'g'))),
s AS (SELECT db, dbid, snap_id, min(end_interval_time) AS min_end, max(end_interval_time) AS max_end,
             min(begin_interval_time) AS min_begin FROM snapshots GROUP BY ALL),
b AS (SELECT r.request_id, r.period, min(s.snap_id) AS begin_snap
      FROM r JOIN s ON s.db = r.db AND s.dbid = r.dbid AND s.max_end >= r.t GROUP BY ALL),
w AS (SELECT r.*, bs.min_end AS begin_end, bs.min_begin AS begin_start, e.min_end AS end_end
      FROM r JOIN b USING (request_id, period)
      JOIN s bs ON bs.db = r.db AND bs.dbid = r.dbid AND bs.snap_id = b.begin_snap
      JOIN s e ON e.db = r.db AND e.dbid = r.dbid AND e.snap_id = b.begin_snap + r.n),
inst AS (SELECT DISTINCT db, inst_id FROM instance_states),
a AS (SELECT * FROM w WHERE period = 'a'),
ai AS (SELECT a.*, unnest(a.lst_a) AS inst_id FROM a WHERE lst_a IS NOT NULL
       UNION ALL SELECT a.*, inst.inst_id FROM a JOIN inst USING (db) WHERE lst_a IS NULL),
docs AS (
  SELECT request_id, kind AS folder,
         'awr_' || db || '_' || con || '_' || inst_id || '_' || strftime(begin_end, '%y%m%d_%H%M') || '_' || strftime(end_end, '%H%M')
           || CASE WHEN fmt IS NULL OR lower(fmt) = 'html' THEN '.html' ELSE '.txt' END AS file_name,
         CAST(inst_id AS VARCHAR) AS inst_label
  FROM ai WHERE kind = 'AWR'
  UNION ALL
  SELECT request_id, kind, 'awrsql_report_' || sql_id || '_' || con || '_' || inst_id || '_' || strftime(begin_end, '%y%m%d_%H%M')
           || '_' || strftime(end_end, '%H%M') || CASE WHEN fmt IS NULL OR lower(fmt) = 'html' THEN '.html' ELSE '.txt' END,
         CAST(inst_id AS VARCHAR)
  FROM ai WHERE kind = 'SQLRPT'
  UNION ALL
  SELECT request_id, kind, 'awr_global_rac_' || db || '_' || con || '_' || strftime(begin_end, '%y%m%d_%H%M') || '_'
           || strftime(end_end, '%H%M') || CASE WHEN fmt IS NULL OR lower(fmt) = 'html' THEN '.html' ELSE '.txt' END, 'ALL'
  FROM a WHERE kind = 'AWR_GLOBAL'
  UNION ALL
  SELECT request_id, kind, 'addm_' || con || '_' || inst_id || '_' || strftime(begin_start, '%Y%m%d_%H%M') || '_'
           || strftime(begin_end, '%H%M') || '.txt', CAST(inst_id AS VARCHAR)
  FROM ai WHERE kind = 'ADDM' AND lst_a IS NOT NULL
  UNION ALL
  SELECT request_id, kind, 'addm_' || con || '_ALL_INST_' || strftime(begin_start, '%Y%m%d_%H%M') || '_'
           || strftime(begin_end, '%H%M') || '.txt', 'ALL_INST'
  FROM a WHERE kind = 'ADDM' AND lst_a IS NULL
  UNION ALL
  SELECT pa.request_id, pa.kind,
         CASE WHEN pa.kind = 'AWR_DIFF' THEN 'awrdiff_' ELSE 'awrdiff_global_rac_' END || pa.con || '_'
           || CASE WHEN pa.kind = 'AWR_DIFF' THEN CAST(coalesce(pa.lst_a[1], 1) AS VARCHAR) ELSE coalesce(array_to_string(pa.lst_a, ','), 'ALL') END
           || '_' || strftime(pa.begin_end, '%y%m%d_%H') || '_' || strftime(pa.end_end, '%H') || '_'
           || CASE WHEN pa.kind = 'AWR_DIFF' THEN CAST(coalesce(pa.lst_b[1], pa.lst_a[1], 1) AS VARCHAR) ELSE coalesce(array_to_string(pa.lst_b, ','), 'ALL') END
           || '_' || strftime(pb.begin_end, '%y%m%d_%H') || '_' || strftime(pb.end_end, '%H')
           || CASE WHEN pa.fmt IS NULL OR lower(pa.fmt) = 'html' THEN '.html' ELSE '.txt' END,
         CASE WHEN pa.kind = 'AWR_DIFF' THEN CAST(coalesce(pa.lst_a[1], 1) AS VARCHAR) ELSE coalesce(array_to_string(pa.lst_a, ','), 'ALL') END
           || '/' || CASE WHEN pa.kind = 'AWR_DIFF' THEN CAST(coalesce(pa.lst_b[1], pa.lst_a[1], 1) AS VARCHAR) ELSE coalesce(array_to_string(pa.lst_b, ','), 'ALL') END
  FROM w pa JOIN w pb ON pa.request_id = pb.request_id AND pa.period = 'a' AND pb.period = 'b'
  WHERE pa.kind IN ('AWR_DIFF', 'AWR_DIFF_GLOBAL')),
ash AS (SELECT r.request_id, r.db, r.begin_time, r.end_time, r.fmt, n.con,
               list_filter(list_transform(string_split(regexp_replace(r.instances, '\s+', '', 'g'), ','), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS l
        FROM report_requests r JOIN names n ON n.db = r.db AND n.k = lower(regexp_replace(r.container, '^\s+|\s+$', '', 'g'))
        WHERE r.kind = 'ASH'),
ashi AS (SELECT ash.*, unnest(l) AS inst_id FROM ash WHERE coalesce(len(l), 0) > 0)
SELECT * FROM docs
UNION ALL
SELECT request_id, 'ASH', 'ashrpt_inst_' || inst_id || '_' || con || '_' || strftime(begin_time, '%y%m%d_%H%M') || '_'
         || strftime(end_time, '%H%M') || CASE WHEN fmt IS NULL OR lower(fmt) = 'html' THEN '.html' ELSE '.txt' END,
       CAST(inst_id AS VARCHAR)
FROM ashi
UNION ALL
SELECT request_id, 'ASH', 'ashrpt_global_' || con || '_' || strftime(begin_time, '%y%m%d_%H%M') || '_'
         || strftime(end_time, '%H%M') || CASE WHEN fmt IS NULL OR lower(fmt) = 'html' THEN '.html' ELSE '.txt' END, 'ALL'
FROM ash WHERE coalesce(len(l), 0) = 0
