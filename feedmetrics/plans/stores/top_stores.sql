SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY sum(visitors) DESC, store_id)::INT
           AS store_rank,
       store_id, sum(visitors)::BIGINT AS total_visitors, count(*) AS record_count
FROM accepted
GROUP BY region, store_id
QUALIFY store_rank <= 10
