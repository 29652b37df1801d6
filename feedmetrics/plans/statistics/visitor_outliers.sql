SELECT record_id, store_id, region, business_date, visitors,
       quantile_disc(visitors, 0.5) OVER (PARTITION BY store_id) AS median_visitors
FROM (SELECT DISTINCT * FROM valid_records)
QUALIFY visitors > 5 * median_visitors::HUGEINT
