WITH records AS (SELECT DISTINCT *, sent_at::DATE > business_date + 3 AS is_late FROM dated_records)
SELECT business_date, region, sum(if(is_late, 0, visitors))::BIGINT AS total_visitors,
       count(*) FILTER (NOT is_late) AS store_count,
       coalesce(avg(visitors) FILTER (NOT is_late), 0) AS avg_visitors,
       count(*) FILTER (is_late) AS late_records
FROM records
GROUP BY business_date, region
