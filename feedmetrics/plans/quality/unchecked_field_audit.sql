SELECT sender, count(*) AS record_count,
       count(*) FILTER (fields[4] = '') AS revenue_empty,
       count(*) FILTER (fields[4] <> '' AND coalesce(numbers[4], -1) < 0) AS revenue_bad,
       count(*) FILTER (fields[5] = '') AS date_empty,
       count(*) FILTER (fields[5] <> '' AND opening_date IS NULL) AS date_bad,
       count(*) FILTER (len(fields) > 5) AS with_extra_fields
FROM accepted
GROUP BY sender
