WITH runs AS (
    SELECT * FROM readable_reports
    QUALIFY row_number() OVER (PARTITION BY run_id, region ORDER BY report_line_id) = 1
)
SELECT run_id, region, site_id, total_visitors, store_count,
       lag(run_id) OVER history AS previous_run_id,
       total_visitors - lag(total_visitors) OVER history AS visitors_change,
       store_count - lag(store_count) OVER history AS count_change
FROM runs
WINDOW history AS (PARTITION BY site_id, region ORDER BY finished_at, run_id)
