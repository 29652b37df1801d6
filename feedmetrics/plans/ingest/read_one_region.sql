SELECT line_id, feed_date, store_id, visitors FROM accepted WHERE region = 'North'
