WITH days AS (
    SELECT store_id, business_date, first(region ORDER BY sent_at DESC, record_id DESC) AS region
    FROM dated_records
    GROUP BY store_id, business_date
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY store_id ORDER BY business_date)
               - row_number() OVER (PARTITION BY store_id, region ORDER BY business_date) AS run
    FROM days
)
SELECT store_id, (row_number() OVER versions)::INT AS version_no, region,
       min(business_date) AS valid_from, lead(min(business_date)) OVER versions AS valid_to,
       count(*) AS days_reported
FROM runs
GROUP BY store_id, region, run
WINDOW versions AS (PARTITION BY store_id ORDER BY min(business_date))
