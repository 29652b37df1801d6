-- The validation rules in DuckDB SQL. Each query's own .sql file follows these definitions.
WITH
known_routes(region, route) AS (VALUES ('North', 0), ('South', 1), ('East', 2), ('West', 3)),
-- Every script has its ten digits in a row, from zero to nine.
unicode_digits AS (
    SELECT string_agg(chr(code::INT), '' ORDER BY code) AS digits
    FROM (FROM range(48, 55296) UNION ALL FROM range(57344, 65536)) AS codes(code)
    WHERE regexp_full_match(chr(code::INT), '\p{Nd}')
),
split_texts AS (
    SELECT line, (SELECT digits FROM unicode_digits) AS all_digits,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_line,
           [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR field IN string_split(line, ',')] AS fields
    FROM (SELECT line FROM feed_lines UNION SELECT line FROM line_fixes WHERE line IS NOT NULL)
),
parsed_texts AS (
    SELECT *,
           [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT)
                 WHEN regexp_full_match(field, '[+-]?\p{Nd}+')
                 THEN try_cast(translate(field, all_digits, repeat('0123456789', 37)) AS BIGINT)
            END FOR field IN fields[1:4]] AS numbers
    FROM split_texts
),
judged_texts AS (
    SELECT line, trimmed_line, fields, numbers,
           fields[1] AS store_id, fields[2] AS region, numbers[3] AS visitors,
           CASE WHEN regexp_full_match(fields[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND fields[5] >= '0001'
                THEN try_cast(fields[5] AS DATE) END AS opening_date,
           CASE WHEN trimmed_line = '' OR starts_with(trimmed_line, 'store_id') THEN 'IGNORED'
                WHEN len(fields) < 5 THEN 'FIELDS'
                WHEN fields[1] = '' THEN 'STORE_ID'
                WHEN fields[2] = '' THEN 'REGION'
                WHEN numbers[3] IS NULL THEN 'VISITORS_NAN'
                WHEN numbers[3] < 0 THEN 'VISITORS_NEGATIVE'
                ELSE 'ACCEPTED' END AS verdict,
           if(verdict IN ('ACCEPTED', 'IGNORED'), verdict, 'REJECTED') AS outcome,
           if(outcome = 'REJECTED', verdict, NULL) AS reject_reason
    FROM parsed_texts
),
classified AS (SELECT * FROM feed_lines JOIN judged_texts USING (line)),
accepted AS (
    SELECT classified.*, coalesce(known_routes.route, 0) AS route,
           known_routes.route IS NOT NULL AS is_known_region
    FROM classified LEFT JOIN known_routes USING (region)
    WHERE outcome = 'ACCEPTED'
),
regions AS (
    SELECT region, sum(visitors)::BIGINT AS total_visitors, count(*) AS store_count,
           sum(visitors) / count(*) AS avg_visitors, route, is_known_region
    FROM accepted
    GROUP BY region, route, is_known_region
),
valid_records AS (
    SELECT * FROM store_records WHERE store_id IS NOT NULL AND region IS NOT NULL AND visitors >= 0
),
dated_records AS (SELECT * FROM valid_records WHERE business_date IS NOT NULL),
valid_subtotals AS (
    SELECT DISTINCT * FROM region_subtotals
    WHERE region IS NOT NULL AND total_visitors >= 0 AND store_count >= 0
),
matched_reports AS (
    SELECT *,
           regexp_extract(
               line,
               '(?s)^(.+)\tTotal Visitors: ([0-9]+)\tStores: ([0-9]+)'
                   || '\tAverage Daily Visitors: ([0-9]+)[.,]([0-9]{2})$',
               ['region', 'total', 'stores', 'units', 'cents']) AS piece
    FROM report_lines
),
readable_reports AS (
    SELECT report_line_id, site_id, run_id, finished_at, file_index, piece.region AS region,
           try_cast(piece.total AS BIGINT) AS total_visitors,
           try_cast(piece.stores AS BIGINT) AS store_count,
           piece.units || '.' || piece.cents AS printed_average
    FROM matched_reports
    WHERE total_visitors IS NOT NULL AND store_count IS NOT NULL
)
