WITH fix_outcomes AS (
    SELECT line_id, coalesce(outcome, 'IGNORED') AS fix_outcome
    FROM line_fixes LEFT JOIN judged_texts USING (line)
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY fixed_at DESC, fix_id DESC) = 1
)
SELECT sender, count(*) AS lines_rejected,
       count(*) FILTER (fix_outcome = 'ACCEPTED') AS lines_repaired,
       count(*) FILTER (fix_outcome = 'IGNORED') AS lines_withdrawn,
       count(*) FILTER (fix_outcome = 'REJECTED') AS lines_still_bad,
       count(*) FILTER (fix_outcome IS NULL) AS lines_unfixed,
       min(received_at) FILTER (coalesce(fix_outcome, outcome) = 'REJECTED') AS waiting_since
FROM classified LEFT JOIN fix_outcomes USING (line_id)
WHERE outcome = 'REJECTED'
GROUP BY sender
