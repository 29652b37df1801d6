-- DuckDB counts edits in bytes, so each character beyond ASCII first becomes a single one.
WITH distances AS (
    SELECT region, store_count, ['North', 'South', 'East', 'West'] AS names,
           [levenshtein(lower(regexp_replace(region, '[^\x00-\x7f]', '?', 'g')), lower(name))
            FOR name IN names] AS edits
    FROM regions
    WHERE NOT is_known_region
)
SELECT region, store_count AS record_count,
       if(list_min(edits) <= 2, names[list_position(edits, list_min(edits))], NULL)
           AS suggested_region,
       if(list_min(edits) <= 2, list_min(edits), NULL)::INT AS edit_distance
FROM distances
