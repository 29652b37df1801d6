WITH marked AS (
    SELECT region, store_id, visitors,
           feed_date IS NULL OR row_number() OVER (
               PARTITION BY store_id, feed_date ORDER BY received_at DESC, line_id DESC) = 1 AS kept
    FROM accepted
)
SELECT region, count(*) FILTER (kept) AS kept_records,
       count(*) FILTER (NOT kept) AS dropped_records,
       count(DISTINCT store_id) FILTER (kept) AS distinct_stores,
       coalesce(sum(visitors) FILTER (kept), 0)::BIGINT AS total_visitors,
       coalesce(avg(visitors) FILTER (kept), 0) AS avg_visitors
FROM marked
GROUP BY region
