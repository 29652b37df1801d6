WITH rounded AS (
    SELECT *, (200 * total_visitors::HUGEINT + store_count) // (2 * store_count) AS cents
    FROM regions
)
SELECT route AS file_index,
       row_number() OVER (PARTITION BY route ORDER BY region) AS line_no,
       concat_ws(chr(9), region, 'Total Visitors: ' || total_visitors, 'Stores: ' || store_count,
                 printf('Average Daily Visitors: %d.%02d', cents // 100, cents % 100))
           AS report_line
FROM rounded
