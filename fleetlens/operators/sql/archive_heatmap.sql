-- Log switches per day and instance over the seven days up to 2024-04-01.
WITH s AS (SELECT DISTINCT db, inst_id, thread_no, sequence_no, first_time FROM log_switches
           WHERE thread_no = inst_id AND first_time >= TIMESTAMP '2024-03-25 00:00:00'
             AND first_time <= TIMESTAMP '2024-04-01 00:00:00')
SELECT db, CAST(first_time AS DATE) AS day, inst_id, dayname(first_time) AS weekday, count(*) AS total,
  count(*) FILTER (WHERE hour(first_time) = 0) AS h0, count(*) FILTER (WHERE hour(first_time) = 1) AS h1,
  count(*) FILTER (WHERE hour(first_time) = 2) AS h2, count(*) FILTER (WHERE hour(first_time) = 3) AS h3,
  count(*) FILTER (WHERE hour(first_time) = 4) AS h4, count(*) FILTER (WHERE hour(first_time) = 5) AS h5,
  count(*) FILTER (WHERE hour(first_time) = 6) AS h6, count(*) FILTER (WHERE hour(first_time) = 7) AS h7,
  count(*) FILTER (WHERE hour(first_time) = 8) AS h8, count(*) FILTER (WHERE hour(first_time) = 9) AS h9,
  count(*) FILTER (WHERE hour(first_time) = 10) AS h10, count(*) FILTER (WHERE hour(first_time) = 11) AS h11,
  count(*) FILTER (WHERE hour(first_time) = 12) AS h12, count(*) FILTER (WHERE hour(first_time) = 13) AS h13,
  count(*) FILTER (WHERE hour(first_time) = 14) AS h14, count(*) FILTER (WHERE hour(first_time) = 15) AS h15,
  count(*) FILTER (WHERE hour(first_time) = 16) AS h16, count(*) FILTER (WHERE hour(first_time) = 17) AS h17,
  count(*) FILTER (WHERE hour(first_time) = 18) AS h18, count(*) FILTER (WHERE hour(first_time) = 19) AS h19,
  count(*) FILTER (WHERE hour(first_time) = 20) AS h20, count(*) FILTER (WHERE hour(first_time) = 21) AS h21,
  count(*) FILTER (WHERE hour(first_time) = 22) AS h22, count(*) FILTER (WHERE hour(first_time) = 23) AS h23,
  CAST((200 * count(*)::HUGEINT + 24) // 48 AS DOUBLE) / 100 AS avg_per_hour
FROM s GROUP BY db, CAST(first_time AS DATE), inst_id, dayname(first_time)
