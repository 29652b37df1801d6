WITH stores AS (SELECT region, store_id, count(*) AS records FROM accepted GROUP BY ALL)
SELECT region, sum(records)::BIGINT AS record_count,
       sum(records) / sum(sum(records)) OVER () AS record_share,
       sum(records) / avg(sum(records)) OVER () AS ratio_to_mean,
       first(store_id ORDER BY records DESC, store_id) AS busiest_store_id,
       max(records) AS busiest_store_records
FROM stores
GROUP BY region
