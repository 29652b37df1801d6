WITH sorted AS (
    SELECT region, count(*) AS n, list(visitors ORDER BY visitors) AS ascending,
           stddev_pop(visitors) AS stddev_visitors
    FROM valid_records
    GROUP BY region
)
SELECT region, n AS record_count, ascending[1] AS min_visitors,
       ascending[(25 * n + 99) // 100] AS p25, ascending[(50 * n + 99) // 100] AS p50,
       ascending[(75 * n + 99) // 100] AS p75, ascending[(99 * n + 99) // 100] AS p99,
       ascending[n] AS max_visitors, stddev_visitors
FROM sorted
