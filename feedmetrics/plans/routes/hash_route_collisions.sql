WITH hashed AS (
    SELECT region, store_count AS record_count, route AS fixed_route,
           list_reduce(
               [xor(('0x' || pair)::BIGINT, 128) - 128
                FOR pair IN regexp_extract_all(hex(encode(region)), '..')],
               lambda hash, byte: (31 * hash + byte) & 2147483647, 1::BIGINT) AS hash_value
    FROM regions
)
SELECT region, record_count, hash_value, (hash_value % 4)::INT AS hash_route, fixed_route,
       count(*) OVER shared AS regions_on_route,
       (sum(record_count) OVER shared)::BIGINT AS records_on_route
FROM hashed
WINDOW shared AS (PARTITION BY hash_value % 4)
