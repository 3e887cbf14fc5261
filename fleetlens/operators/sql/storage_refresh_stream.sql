SELECT db, captured_at, con_id, tablespace_name, used_mb, max_mb, pct_max, coalesce(pct_max >= 80, false) AS is_alert
FROM {tablespace_usage}
