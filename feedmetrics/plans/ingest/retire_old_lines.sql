WITH aged AS (
    SELECT *, (SELECT max(received_at)::DATE FROM feed_lines) - received_at::DATE > 30 AS is_old
    FROM accepted
)
SELECT region,
       sum(if(is_old, visitors, 0))::BIGINT AS retired_visitors,
       count(*) FILTER (is_old) AS retired_records,
       sum(if(is_old, 0, visitors))::BIGINT AS kept_visitors,
       count(*) FILTER (NOT is_old) AS kept_records,
       sum(visitors) / count(*) AS avg_visitors
FROM aged
GROUP BY region
