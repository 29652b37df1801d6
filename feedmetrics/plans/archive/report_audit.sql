SELECT report_line_id, 'UNREADABLE' AS fault, run_id
FROM report_lines ANTI JOIN readable_reports USING (report_line_id)
UNION ALL
SELECT report_line_id, 'WRONG_AVERAGE', run_id
FROM readable_reports
WHERE try_cast(replace(printed_average, '.', '') AS HUGEINT) IS DISTINCT FROM coalesce(
    (200 * total_visitors::HUGEINT + store_count) // nullif(2 * store_count::HUGEINT, 0), 0)
UNION ALL
SELECT report_line_id, 'WRONG_FILE', run_id
FROM readable_reports LEFT JOIN known_routes USING (region)
WHERE file_index <> coalesce(route, 0)
UNION ALL
SELECT report_line_id, 'REPEATED_REGION', run_id
FROM readable_reports
QUALIFY row_number() OVER (PARTITION BY run_id, region ORDER BY report_line_id) > 1
