SELECT feed_date, region, sum(visitors)::BIGINT AS total_visitors, count(*) AS store_count,
       sum(visitors) / count(*) AS avg_visitors, max(received_at) AS last_received_at
FROM accepted
GROUP BY feed_date, region
