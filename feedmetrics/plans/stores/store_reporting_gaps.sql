WITH days AS (SELECT DISTINCT store_id, business_date FROM dated_records)
SELECT resumed.store_id, paused.business_date + 1 AS first_missing_date,
       resumed.business_date - 1 AS last_missing_date,
       (resumed.business_date - paused.business_date - 1)::INT AS missing_days
FROM days AS resumed
ASOF JOIN days AS paused
    ON resumed.store_id = paused.store_id AND resumed.business_date > paused.business_date
WHERE missing_days >= 3
