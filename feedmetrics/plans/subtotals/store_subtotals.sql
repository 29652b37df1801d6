SELECT region, store_id, sum(visitors)::BIGINT AS total_visitors, count(*) AS record_count,
       (sum(sum(visitors)) OVER (PARTITION BY region))::BIGINT AS region_visitors,
       (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS region_records,
       total_visitors / nullif(region_visitors, 0) AS visitor_share
FROM accepted
GROUP BY region, store_id
