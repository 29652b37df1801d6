WITH pairs(source, region, total, records) AS (
    SELECT 'lines', region, visitors, 1 FROM accepted
    UNION ALL SELECT 'records', region, visitors, 1 FROM valid_records
    UNION ALL SELECT 'subtotals', region, total_visitors, store_count FROM valid_subtotals
)
SELECT region, sum(total)::BIGINT AS total_visitors, sum(records)::BIGINT AS store_count,
       coalesce(sum(total) / nullif(sum(records), 0), 0) AS avg_visitors,
       count(DISTINCT source)::INT AS source_count
FROM pairs
GROUP BY region
