WITH sharded AS (
    SELECT route, store_id, visitors,
           (row_number() OVER (PARTITION BY route ORDER BY store_id, line_id) - 1)
               // ((count(*) OVER () + 31) // 32) AS shard_no
    FROM accepted
)
SELECT route, shard_no::INT AS shard_no, count(*) AS record_count,
       sum(visitors)::BIGINT AS total_visitors,
       min(store_id) AS first_store_id, max(store_id) AS last_store_id
FROM sharded
GROUP BY route, shard_no
