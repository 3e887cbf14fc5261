-- Parallel coordinators and workers per capture.
SELECT DISTINCT db, captured_at, inst_id, sid, serial_no,
       CASE WHEN qc_inst_id IS NULL THEN 'QC' ELSE '(Slave)' END AS role,
       CASE WHEN qc_inst_id IS NULL THEN sid ELSE qc_sid END AS qc_sid,
       CASE WHEN qc_inst_id IS NULL THEN username
            WHEN program IS NULL THEN NULL
            ELSE ' - ' || lower(substring(program, greatest(length(program) - 4, 1),
                                          length(program) - greatest(length(program) - 4, 1))) END AS username,
       spid, server_set, req_degree, degree, sql_id, program, module, logon_time, last_call_et
FROM session_samples WHERE qc_sid IS NOT NULL
