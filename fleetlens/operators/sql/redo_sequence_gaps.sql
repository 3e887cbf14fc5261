-- Missing log sequence numbers per database thread.
WITH s AS (SELECT DISTINCT db, thread_no, sequence_no FROM log_switches),
n AS (SELECT *, lead(sequence_no) OVER (PARTITION BY db, thread_no ORDER BY sequence_no) AS nxt FROM s)
SELECT db, thread_no, sequence_no + 1 AS first_missing, nxt - 1 AS last_missing, nxt - sequence_no - 1 AS missing
FROM n WHERE nxt > sequence_no + 1
