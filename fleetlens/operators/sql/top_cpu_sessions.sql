-- Top 15 CPU sessions per capture and instance.
SELECT db, captured_at, inst_id, rank, sid, serial_no, spid, sql_id, username,
       substring(program, 1, 35) AS program, substring(module, 1, 25) AS module, osuser,
       substring(machine, 1, 25) AS machine, status, cpu_used_centis / 100.0 AS cpu_sec,
       CAST((200 * last_call_et::HUGEINT + 60) // 120 AS DOUBLE) / 100 AS active_min, logon_time
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY db, captured_at, inst_id
                                    ORDER BY cpu_used_centis DESC, sid, serial_no) AS INTEGER) AS rank
  FROM (SELECT DISTINCT * FROM session_samples)
  WHERE status = 'ACTIVE' AND username IS NOT NULL AND username <> 'SYS' AND cpu_used_centis > 0
) WHERE rank <= 15
