WITH latest_runs AS (
    SELECT site_id, first(run_id ORDER BY finished_at DESC, run_id DESC) AS run_id
    FROM report_lines
    GROUP BY site_id
),
pairs AS (
    SELECT 'SUBTOTALS' AS pair_source, region, store_count FROM valid_subtotals
    UNION ALL
    SELECT 'REPORTS', region, first(store_count ORDER BY report_line_id)
    FROM readable_reports SEMI JOIN latest_runs USING (site_id, run_id)
    GROUP BY site_id, region
)
SELECT pair_source, region, count(*) FILTER (store_count = 0) AS zero_pairs, count(*) AS pair_count,
       sum(store_count)::BIGINT AS merged_count, sum(store_count) = 0 AS is_empty
FROM pairs
GROUP BY pair_source, region
HAVING min(store_count) = 0
