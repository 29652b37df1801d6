SELECT region, listed.route IS NOT NULL AS is_known_region,
       coalesce((listed.route % 8 + 8) % 8, 0) AS file_index,
       row_number() OVER (PARTITION BY file_index ORDER BY region) AS line_no,
       total_visitors, store_count, avg_visitors
FROM regions LEFT JOIN region_routes AS listed USING (region)
