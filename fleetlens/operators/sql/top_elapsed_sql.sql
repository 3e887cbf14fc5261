-- Sessions and their cursors, 20 per capture by instance then seconds per execution.
WITH s AS (SELECT DISTINCT * FROM session_samples
           WHERE username IS NOT NULL AND username NOT IN ('SYS', 'SYSRAC', 'PUBLIC', 'GGADMIN', 'DBSNMP')),
c AS (SELECT DISTINCT db, captured_at, inst_id, con_id, sql_id, child_number, executions, elapsed_time_us,
             substring(sql_fulltext, 1, 75) AS text FROM sql_cursors),
j AS (SELECT s.*, c.executions, c.elapsed_time_us, c.text FROM s JOIN c
      ON s.db = c.db AND s.captured_at = c.captured_at AND s.inst_id = c.inst_id AND s.sql_id = c.sql_id
     AND s.sql_child_number = c.child_number),
o AS (SELECT db, captured_at, inst_id, sid, serial_no, status, username, logon_time, sql_id, executions,
             last_call_et / 60.0 AS active_min, txn_undo_records AS undo_records,
             CAST((200 * elapsed_time_us::HUGEINT + 1000000) // 2000000 AS DOUBLE) / 100 AS elapsed_sec,
             CAST((200 * elapsed_time_us::HUGEINT + (CASE WHEN executions = 0 THEN 1 ELSE executions END) * 1000000)
                  // (2 * (CASE WHEN executions = 0 THEN 1 ELSE executions END) * 1000000) AS DOUBLE) / 100 AS per_exec_sec,
             CASE command WHEN 0 THEN 'No Command' WHEN 1 THEN 'Create Table' WHEN 2 THEN 'Insert' WHEN 3 THEN 'Select'
               WHEN 6 THEN 'Update' WHEN 7 THEN 'Delete' WHEN 9 THEN 'Create Index' WHEN 15 THEN 'Alter Table'
               WHEN 21 THEN 'Create View' WHEN 23 THEN 'Validate Index' WHEN 35 THEN 'Alter Database'
               WHEN 39 THEN 'Create Tablespace' WHEN 40 THEN 'Alter Tablespace' WHEN 41 THEN 'Drop Tablespace'
               WHEN 53 THEN 'Drop User' WHEN 62 THEN 'Analyze Table' WHEN 63 THEN 'Analyze Index'
               ELSE CAST(command AS VARCHAR) || ': Other' END AS command,
             event, text
      FROM j)
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY db, captured_at ORDER BY inst_id, per_exec_sec DESC NULLS LAST, sid) AS r FROM o)
WHERE r <= 20
