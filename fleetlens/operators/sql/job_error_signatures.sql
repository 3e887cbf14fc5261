-- Failed runs grouped by error number and masked first line.
WITH c AS (SELECT * FROM (SELECT DISTINCT * FROM job_runs)
           QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY collected_at DESC) = 1),
f AS (SELECT *, CASE WHEN additional_info IS NOT NULL THEN
         trim(regexp_replace(regexp_replace(regexp_extract(additional_info, '^[^\r\n]*'), '"[^"]*"', '"?"', 'g'),
                             '[0-9]+', '#', 'g'), E' \t\r\n\x0B\f') END AS signature
      FROM c WHERE status = 'FAILED')
SELECT error_no, signature, count(*) AS runs, count(DISTINCT db) AS databases,
       count(DISTINCT (db, con_id, owner, job_name)) AS jobs, min(log_date) AS first_seen, max(log_date) AS last_seen
FROM f GROUP BY ALL
