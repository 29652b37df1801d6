SELECT sender, reject_reason, count(*) AS line_count,
       count(*) / sum(count(*)) OVER (PARTITION BY sender) AS reject_share,
       min(line_id) AS example_line_id
FROM classified
WHERE outcome = 'REJECTED'
GROUP BY reject_reason, ROLLUP (sender)
