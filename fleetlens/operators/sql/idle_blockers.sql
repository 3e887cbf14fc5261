-- Inactive sessions with an open transaction that block others.
WITH s AS (SELECT DISTINCT * FROM session_samples),
w AS (SELECT db, captured_at, coalesce(blocking_instance, inst_id) AS inst_id,
             blocking_session AS sid, count(*) AS waiters
      FROM s WHERE blocking_session IS NOT NULL GROUP BY ALL)
SELECT s.db, s.captured_at, s.inst_id, s.sid, s.serial_no, s.username, s.machine, s.program,
       s.last_call_et, s.txn_undo_records AS undo_records, w.waiters
FROM s JOIN w USING (db, captured_at, inst_id, sid)
WHERE s.status = 'INACTIVE' AND s.txn_undo_records IS NOT NULL
