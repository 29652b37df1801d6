WITH latest_runs AS (
    SELECT site_id, first(run_id ORDER BY finished_at DESC, run_id DESC) AS run_id
    FROM report_lines
    GROUP BY site_id
),
counted AS (
    SELECT * FROM readable_reports SEMI JOIN latest_runs USING (site_id, run_id)
    QUALIFY row_number() OVER (PARTITION BY site_id, region ORDER BY report_line_id) = 1
)
SELECT region, sum(total_visitors)::BIGINT AS total_visitors,
       sum(store_count)::BIGINT AS store_count, count(*) AS site_count,
       coalesce(sum(total_visitors) / nullif(sum(store_count), 0), 0) AS avg_visitors
FROM counted
GROUP BY region
