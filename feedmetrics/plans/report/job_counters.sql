SELECT count(*) AS lines_read,
       count(*) FILTER (outcome = 'ACCEPTED') AS records_processed,
       count(*) FILTER (outcome = 'REJECTED') AS records_skipped,
       count(*) FILTER (outcome = 'IGNORED') AS records_ignored,
       (SELECT count(*) FROM accepted WHERE NOT is_known_region) AS unknown_region_records,
       (SELECT count(*) FROM regions) AS regions_written,
       (SELECT count(*) FROM accepted) AS stores_written
FROM classified
