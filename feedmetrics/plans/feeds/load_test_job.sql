WITH copied AS (
    SELECT region, visitors, outcome,
           if(row_number() OVER (ORDER BY line_id) <= count(*) OVER () // 2, 3, 2) AS copies
    FROM classified
)
SELECT region, sum(visitors * copies)::BIGINT AS total_visitors, sum(copies)::BIGINT AS store_count,
       ((200 * sum(visitors * copies) + sum(copies)) // (2 * sum(copies))) / 100 AS avg_visitors
FROM copied
WHERE outcome = 'ACCEPTED'
GROUP BY region
