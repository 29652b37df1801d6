WITH numbered AS (
    SELECT line, row_number() OVER (ORDER BY file_id, line_no, line_id) - 1 AS place,
           least(1000000, (count(*) OVER () + 7) // 8) AS piece_length
    FROM feed_lines
)
SELECT place // piece_length AS piece_no, count(*) AS line_count,
       sum(strlen(line) + 1)::BIGINT AS byte_count,
       arg_min(line, place) AS first_line, arg_max(line, place) AS last_line
FROM numbered
GROUP BY piece_no
