WITH records AS (
    SELECT file_id, feed_date, visitors,
           first(file_id) OVER (
               PARTITION BY feed_date, store_id, region, visitors ORDER BY received_at, file_id
           ) AS first_file_id
    FROM accepted
)
SELECT file_id, count(*) AS record_count, sum(visitors)::BIGINT AS total_visitors
FROM records
GROUP BY file_id
HAVING bool_and(feed_date IS NOT NULL AND first_file_id <> file_id)
