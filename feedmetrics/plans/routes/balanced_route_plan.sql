WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT region, store_count, row_number() OVER (ORDER BY store_count DESC, region) AS turn
    FROM regions
),
placed(turn, route, loads) AS (
    SELECT 0::BIGINT, NULL::INT, [0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT ranked.turn, list_position(loads, list_min(loads)) - 1 AS emptiest,
           [loads[number + 1] + if(number = emptiest, store_count, 0) FOR number IN range(4)]
    FROM placed JOIN ranked ON ranked.turn = placed.turn + 1
)
SELECT region, store_count AS record_count, route AS planned_route,
       (sum(store_count) OVER (PARTITION BY route))::BIGINT AS route_records
FROM ranked JOIN placed USING (turn)
