SELECT region, count(*) AS record_count, sum(visitors)::BIGINT AS total_visitors,
       count(DISTINCT sender) AS sender_count, min(line_id) AS example_line_id
FROM accepted
WHERE NOT is_known_region
GROUP BY region
