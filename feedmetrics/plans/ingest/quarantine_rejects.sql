SELECT line_id, file_id, line_no, trimmed_line AS line, reject_reason
FROM classified
WHERE outcome = 'REJECTED'
