-- DuckDB counts edits in bytes, so each character beyond ASCII first becomes a single one.
WITH near_names AS (
    SELECT region,
           [name FOR name IN ['North', 'South', 'East', 'West']
            IF damerau_levenshtein(lower(regexp_replace(region, '[^\x00-\x7f]', '?', 'g')),
                                   lower(name)) <= 1] AS within_one_edit
    FROM regions ANTI JOIN region_routes USING (region)
    WHERE NOT is_known_region
)
SELECT region, route, NULL::VARCHAR AS suggested_region FROM region_routes
UNION ALL
SELECT near_names.region, route, meant.region
FROM near_names JOIN region_routes AS meant ON meant.region = within_one_edit[1]
WHERE len(within_one_edit) = 1
