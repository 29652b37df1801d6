SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) FILTER (outcome = 'ACCEPTED') AS records_processed,
       count(*) FILTER (outcome = 'REJECTED') AS records_skipped,
       count(*) FILTER (outcome = 'IGNORED') AS records_ignored,
       9 * records_skipped > records_processed AS is_alert
FROM classified
GROUP BY hour_start
