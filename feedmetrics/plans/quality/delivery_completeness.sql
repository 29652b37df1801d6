WITH dated AS (SELECT * FROM feed_lines WHERE feed_date IS NOT NULL),
expected AS (
    SELECT sender,
           unnest((SELECT generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY)
                   FROM dated))::DATE AS feed_date
    FROM (SELECT DISTINCT sender FROM dated)
)
SELECT sender, feed_date, count(DISTINCT file_id) AS file_count, count(line_id) AS line_count,
       min(received_at) AS first_received_at,
       CASE WHEN line_count = 0 THEN 'MISSING'
            WHEN first_received_at::DATE >= feed_date + 2 THEN 'LATE'
            ELSE 'ON_TIME' END AS delivery_status
FROM expected LEFT JOIN dated USING (sender, feed_date)
GROUP BY sender, feed_date
