-- One current row per archived log: newest export, then applied, then archived.
SELECT db, dest_id, thread_no, sequence_no, name, applied, archived, completion_time, collected_at
FROM (SELECT DISTINCT * FROM archived_logs)
QUALIFY row_number() OVER (PARTITION BY db, dest_id, thread_no, sequence_no
                           ORDER BY collected_at DESC, (applied = 'YES') DESC, (archived = 'YES') DESC) = 1
