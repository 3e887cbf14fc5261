-- Containers per capture and instance.
SELECT DISTINCT db, captured_at, con_id, inst_id, dbid, name, open_mode, restricted, open_time
FROM container_states
