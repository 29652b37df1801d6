SELECT file_id, count(*) AS line_count, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count,
       max(strlen(line) + 1) AS max_line_bytes, avg(strlen(line) + 1) AS mean_line_bytes
FROM feed_lines
GROUP BY ROLLUP (file_id)
