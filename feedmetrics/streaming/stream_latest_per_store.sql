SELECT store_id, record_id, business_date, region, visitors, daily_revenue
FROM dated_records
QUALIFY row_number() OVER (
    PARTITION BY store_id ORDER BY business_date DESC, sent_at DESC, record_id DESC) = 1
