-- Session rows of every database, container and instance, repeated rows once.
SELECT DISTINCT db, captured_at, inst_id, con_id, sid, serial_no, username, status, sql_id, event FROM session_samples
