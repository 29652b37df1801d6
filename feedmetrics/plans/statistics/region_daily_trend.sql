WITH days AS (
    SELECT region, business_date, sum(visitors)::BIGINT AS total_visitors, count(*) AS store_count
    FROM dated_records
    GROUP BY region, business_date
)
SELECT today.region, today.business_date, today.total_visitors, today.store_count,
       sum(other.total_visitors) FILTER (other.business_date > today.business_date - 7)
           / sum(other.store_count) FILTER (other.business_date > today.business_date - 7)
           AS avg_visitors_7d,
       max(today.total_visitors - other.total_visitors)
           FILTER (other.business_date = today.business_date - 7) AS week_change
FROM days AS today
JOIN days AS other
  ON other.region = today.region
 AND other.business_date BETWEEN today.business_date - 7 AND today.business_date
GROUP BY ALL
