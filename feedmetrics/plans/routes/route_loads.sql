WITH outputs AS (
    SELECT output_count, unnest(range(output_count))::INT AS output_no
    FROM unnest([1, 2, 3, 4, 8]) AS counts(output_count)
)
SELECT output_count, output_no, count(region) AS region_count,
       coalesce(sum(store_count), 0)::BIGINT AS record_count,
       coalesce(sum(store_count) / (SELECT sum(store_count) FROM regions), 0) AS record_share
FROM outputs LEFT JOIN regions ON route % output_count = output_no
GROUP BY output_count, output_no
