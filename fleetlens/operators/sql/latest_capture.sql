-- Session rows of each database's newest capture up to 2024-04-01.
WITH s AS (SELECT * FROM session_samples WHERE captured_at <= TIMESTAMP '2024-04-01 00:00:00'),
m AS (SELECT db, max(captured_at) AS captured_at FROM s GROUP BY db)
SELECT DISTINCT db, captured_at, inst_id, sid, serial_no, status, username, sql_id
FROM s JOIN m USING (db, captured_at)
