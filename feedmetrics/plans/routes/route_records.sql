SELECT line_id, route,
       row_number() OVER (PARTITION BY route ORDER BY region, store_id, line_id) AS sort_position,
       region, store_id, visitors
FROM accepted
