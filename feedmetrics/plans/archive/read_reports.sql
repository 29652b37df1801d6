SELECT report_line_id, run_id, file_index, region IS NOT NULL AS is_readable, region,
       total_visitors, store_count, printed_average::DOUBLE AS avg_visitors
FROM report_lines LEFT JOIN readable_reports USING (report_line_id, run_id, file_index)
