WITH weeks AS (
    SELECT store_id, region, date_trunc('week', business_date)::DATE AS week_start,
           sum(visitors) AS visitors
    FROM (SELECT DISTINCT * FROM dated_records)
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weeks),
compared AS (
    SELECT store_id, region, week_start, earlier.visitors AS before, weeks.visitors AS after
    FROM earlier FULL JOIN weeks USING (store_id, region, week_start)
),
caused AS (
    SELECT *,
           CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN 'same'
                WHEN (store_id, week_start) NOT IN (SELECT (store_id, week_start) FROM earlier)
                     THEN 'started'
                WHEN (store_id, week_start) NOT IN (SELECT (store_id, week_start) FROM weeks)
                     THEN 'stopped'
                WHEN before IS NULL THEN 'in'
                ELSE 'out' END AS cause
    FROM compared
    WHERE week_start > (SELECT min(week_start) FROM weeks)
      AND week_start <= (SELECT max(week_start) FROM weeks)
)
SELECT region, week_start,
       coalesce(sum(before), 0)::BIGINT AS previous_visitors,
       coalesce(sum(after), 0)::BIGINT AS total_visitors,
       sum(if(cause = 'same', after - before, 0))::BIGINT AS same_store_change,
       sum(if(cause = 'in', after, 0))::BIGINT AS moved_in,
       sum(if(cause = 'started', after, 0))::BIGINT AS started,
       sum(if(cause = 'out', before, 0))::BIGINT AS moved_out,
       sum(if(cause = 'stopped', before, 0))::BIGINT AS stopped
FROM caused
GROUP BY region, week_start
