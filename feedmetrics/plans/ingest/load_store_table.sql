SELECT line_id, feed_date, store_id, region, visitors, numbers[4] AS daily_revenue, opening_date
FROM accepted
