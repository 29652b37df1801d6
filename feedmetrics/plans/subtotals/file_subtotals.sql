SELECT file_id, region, sum(visitors)::BIGINT AS total_visitors, count(*) AS store_count,
       printf('{totalVisitors=%d, storeCount=%d}', total_visitors, store_count) AS pair_text
FROM accepted
GROUP BY file_id, region
