-- Instance and database state per capture.
SELECT DISTINCT db, captured_at, inst_id, instance_name, host_name, startup_time, logins, status,
       open_mode, log_mode, database_role, controlfile_type
FROM instance_states
