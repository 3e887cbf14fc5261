-- Sessions with an open transaction.
SELECT DISTINCT db, captured_at, inst_id, sid, serial_no, username, program, status, sql_id,
       txn_undo_records AS undo_records, txn_undo_blocks AS undo_blocks, logon_time
FROM session_samples WHERE txn_undo_records IS NOT NULL
