SELECT file_id, count(*) AS lines_read,
       count(*) FILTER (outcome = 'ACCEPTED') AS records_processed,
       count(*) FILTER (outcome = 'REJECTED') AS records_skipped,
       count(*) FILTER (outcome = 'IGNORED') AS records_ignored,
       records_skipped / nullif(records_processed + records_skipped, 0) AS skip_rate,
       records_processed = 0 OR 4 * records_skipped > records_processed AS is_suspect
FROM classified
GROUP BY file_id
