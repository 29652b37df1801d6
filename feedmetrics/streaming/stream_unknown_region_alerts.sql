SELECT sender, region, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at,
       count(*) AS record_count
FROM accepted ANTI JOIN region_routes USING (region)
GROUP BY sender, region
