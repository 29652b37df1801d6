WITH spellings AS (
    SELECT total_visitors, store_count,
           array_to_string(
               [CASE WHEN unicode(region[place]) > 127 THEN region[place]
                     WHEN place = 1 OR region[place - 1] = ' ' THEN upper(region[place])
                     ELSE lower(region[place]) END
                FOR place IN range(1, length(region) + 1)], '') AS title
    FROM regions
)
SELECT title AS region, sum(total_visitors)::BIGINT AS total_visitors,
       sum(store_count)::BIGINT AS store_count,
       sum(total_visitors) / sum(store_count) AS avg_visitors, count(*) AS spelling_count,
       coalesce(min(route), 0) AS route
FROM spellings LEFT JOIN known_routes ON known_routes.region = title
GROUP BY title
