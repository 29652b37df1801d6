WITH salts AS (
    SELECT region, count(*) AS records
    FROM accepted
    GROUP BY region, ('0x' || md5(store_id)[:8])::BIGINT % 64
)
SELECT region, total_visitors, store_count, avg_visitors, count(*) AS salts_used,
       max(records) AS largest_salt_records, max(records) / store_count AS largest_salt_share
FROM regions JOIN salts USING (region)
GROUP BY region, total_visitors, store_count, avg_visitors
