WITH records AS (
    SELECT DISTINCT *, coalesce(daily_revenue >= 0, false) AS is_training FROM valid_records
),
upper_half AS (
    SELECT region, daily_revenue / visitors AS rate
    FROM records
    WHERE is_training AND visitors > 0
    QUALIFY 2 * sum(visitors) OVER (PARTITION BY region ORDER BY rate)
            >= sum(visitors) OVER (PARTITION BY region)
),
rates AS (SELECT region, min(rate) AS revenue_rate FROM upper_half GROUP BY region)
SELECT region, count(*) FILTER (is_training) AS training_records, revenue_rate,
       avg(abs(daily_revenue - revenue_rate * visitors)) FILTER (is_training) AS mean_abs_error,
       count(*) FILTER (NOT is_training) AS lacking_records,
       revenue_rate * sum(if(is_training, 0, visitors)) AS estimated_revenue
FROM records JOIN rates USING (region)
GROUP BY region, revenue_rate
