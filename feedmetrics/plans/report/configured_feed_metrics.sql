WITH readings AS (
    SELECT 'revenue_by_region' AS setting_name, store_id, fields[2] AS group_value,
           numbers[4] AS measure
    FROM classified WHERE len(fields) >= 5
    UNION ALL
    SELECT 'visitors_by_opening', store_id, fields[5], numbers[3]
    FROM classified WHERE len(fields) >= 5
    UNION ALL
    SELECT 'visitors_short_lines', store_id, fields[2], numbers[3]
    FROM classified WHERE len(fields) >= 3
)
SELECT setting_name, group_value, sum(measure)::BIGINT AS measure_total, count(*) AS record_count,
       sum(measure) / count(*) AS measure_avg
FROM readings
WHERE store_id <> '' AND NOT starts_with(store_id, 'store_id') AND group_value <> ''
      AND measure >= 0
GROUP BY setting_name, group_value
