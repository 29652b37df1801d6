-- With n values, their sum s and their sum of squares q, a value x lies within four standard
-- deviations exactly if (n x - s)^2 <= 16 (n q - s^2).
WITH RECURSIVE passes(pass, region, visitors) AS (
    SELECT 0, region, visitors::HUGEINT FROM accepted
    UNION ALL
    SELECT pass + 1, region, visitors
    FROM (
        SELECT *, (n * visitors - s) * (n * visitors - s) <= 16 * (n * q - s * s) AS stays
        FROM (
            SELECT *, count(*) OVER whole AS n, sum(visitors) OVER whole AS s,
                   sum(visitors * visitors) OVER whole AS q
            FROM passes
            WINDOW whole AS (PARTITION BY region)
        )
    )
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY region)
)
SELECT region, max(count(*)) OVER (PARTITION BY region) AS record_count, count(*) AS kept_records,
       sum(visitors) / count(*) AS clipped_avg, max(visitors)::BIGINT AS max_kept, pass AS rounds
FROM passes
GROUP BY region, pass
QUALIFY pass = max(pass) OVER (PARTITION BY region)
