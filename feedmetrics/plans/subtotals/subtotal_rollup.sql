WITH dated AS (SELECT * FROM valid_subtotals WHERE business_date IS NOT NULL),
grains(grain, region, period_start, total, records) AS (
    SELECT 'DAY', region, business_date, total_visitors, store_count FROM dated
    UNION ALL
    SELECT 'MONTH', region, date_trunc('month', business_date)::DATE, total_visitors, store_count
    FROM dated
    UNION ALL SELECT 'REGION', region, NULL, total_visitors, store_count FROM valid_subtotals
    UNION ALL SELECT 'ALL', NULL, NULL, total_visitors, store_count FROM valid_subtotals
)
SELECT grain, region, period_start, sum(total)::BIGINT AS total_visitors,
       sum(records)::BIGINT AS store_count,
       coalesce(sum(total) / nullif(sum(records), 0), 0) AS avg_visitors
FROM grains
GROUP BY grain, region, period_start
