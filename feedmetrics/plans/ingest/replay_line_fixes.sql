WITH latest_fixes AS (
    SELECT line_id, line FROM line_fixes
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fixed_at DESC, fix_id DESC) = 1
),
versions(is_fixed, line) AS (
    SELECT false, line FROM feed_lines
    UNION ALL SELECT true, line FROM feed_lines ANTI JOIN latest_fixes USING (line_id)
    UNION ALL SELECT true, line FROM latest_fixes SEMI JOIN feed_lines USING (line_id)
)
SELECT region,
       sum(if(is_fixed, 0, visitors))::BIGINT AS visitors_before,
       count(*) FILTER (NOT is_fixed) AS records_before,
       sum(if(is_fixed, visitors, 0))::BIGINT AS visitors_after,
       count(*) FILTER (is_fixed) AS records_after
FROM versions JOIN judged_texts USING (line)
WHERE outcome = 'ACCEPTED'
GROUP BY region
