WITH tasks AS (SELECT DISTINCT * FROM advisor_tasks WHERE regexp_full_match(task_name, 'ADDM:[0-9]+_[0-9]+_[0-9]+')),
texts AS (SELECT db, task_name, list_transform(string_split(report_text, chr(10)), lambda x: regexp_replace(x, '\s+$', '')) AS lines FROM tasks),
lines AS (SELECT db, task_name, unnest(lines) AS line, unnest(list_append(lines[2:], NULL)) AS following FROM texts),
findings AS (
  SELECT db, task_name, regexp_extract(line, '^Finding [0-9]+: (.+)$', 1) AS title,
    CAST(nullif(regexp_extract(following, '^Impact: ([0-9]+(?:\.[0-9]+)?)% of activity, [0-9]+(?:\.[0-9]+)? sessions$', 1), '') AS DOUBLE) AS impact
  FROM lines WHERE regexp_full_match(line, 'Finding [0-9]+: .+')),
titles AS (
  SELECT title, count(*) AS findings, count(DISTINCT (db, task_name)) AS tasks, count(DISTINCT db) AS databases, avg(impact) AS avg_impact_pct, max(impact) AS max_impact_pct
  FROM findings GROUP BY title)
SELECT title, row_number() OVER (ORDER BY findings DESC, title) AS rank, findings, tasks, databases, avg_impact_pct, max_impact_pct FROM titles
