WITH rejects AS (
    SELECT line_id, received_at, line, fields, string_split(line, ',') AS part,
           CASE WHEN regexp_full_match(line, '[^,;|]*') THEN chr(9)
                WHEN regexp_full_match(line, '[^,|]*') THEN ';'
                WHEN regexp_full_match(line, '[^,;]*') THEN '|' END AS separator,
           regexp_extract(part[3], '^[\x00-\x20\xA0]*([0-9]+)[\x00-\x20\xA0]*$', 1) AS bare_number
    FROM classified ANTI JOIN line_fixes USING (line_id)
    WHERE outcome = 'REJECTED'
),
repaired AS (
    SELECT line_id, received_at,
           CASE WHEN len(string_split(line, separator)) = 5 THEN 'OTHER_SEPARATOR'
                WHEN regexp_full_match(fields[3], '[0-9]+\.0?0?') THEN 'ZERO_DECIMALS'
                WHEN regexp_full_match(part[3] || ',' || part[4],
                                       '[\x00-\x20]*"[0-9]{1,3},[0-9]{3}"[\x00-\x20]*')
                     THEN 'QUOTED_THOUSANDS'
                WHEN bare_number <> '' THEN 'NO_BREAK_SPACE'
           END AS repair,
           CASE repair
                WHEN 'OTHER_SEPARATOR' THEN string_split(line, separator)
                WHEN 'ZERO_DECIMALS' THEN part[:2] || [split_part(fields[3], '.', 1)] || part[4:]
                WHEN 'QUOTED_THOUSANDS'
                     THEN part[:2] || [trim(fields[3] || fields[4], '"')] || part[5:]
                WHEN 'NO_BREAK_SPACE' THEN part[:2] || [bare_number] || part[4:]
           END AS new_part,
           [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR field IN new_part] AS new_fields
    FROM rejects
),
parsed AS (
    SELECT *,
           translate(new_fields[3], (SELECT digits FROM unicode_digits), repeat('0123456789', 37))
               AS visitors
    FROM repaired
)
SELECT (SELECT least(min(fix_id), 0) FROM line_fixes) - row_number() OVER (ORDER BY line_id)
           AS fix_id,
       line_id, received_at AS fixed_at, array_to_string(new_part, ',') AS line, repair
FROM parsed
WHERE len(new_fields) >= 5 AND new_fields[1] <> '' AND new_fields[2] <> ''
  AND regexp_full_match(visitors, '[+-]?[0-9]+') AND try_cast(visitors AS BIGINT) >= 0
