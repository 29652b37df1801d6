SELECT region, sum(total_visitors)::BIGINT AS total_visitors,
       sum(store_count)::BIGINT AS store_count, count(*) AS subtotal_count,
       coalesce(sum(total_visitors) / nullif(sum(store_count), 0), 0) AS avg_visitors
FROM valid_subtotals
GROUP BY region
