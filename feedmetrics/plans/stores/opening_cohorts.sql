SELECT region, year(opening_date)::INT AS opening_year, count(*) AS record_count,
       count(DISTINCT store_id) AS distinct_stores, sum(visitors)::BIGINT AS total_visitors,
       avg(visitors) AS avg_visitors,
       coalesce(sum(daily_revenue) FILTER (daily_revenue >= 0), 0)::BIGINT AS total_revenue,
       total_revenue / nullif(sum(visitors) FILTER (daily_revenue >= 0), 0) AS revenue_per_visitor
FROM valid_records
GROUP BY region, opening_year
