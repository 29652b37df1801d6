WITH files AS (
    SELECT file_id, list(line ORDER BY line_no, line_id) AS content, min(received_at) AS arrival
    FROM feed_lines
    GROUP BY file_id
)
SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY arrival, file_id) AS original_file_id,
       len(content) AS line_count
FROM files
QUALIFY file_id <> original_file_id
