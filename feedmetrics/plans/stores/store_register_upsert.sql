WITH candidates AS (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sent_at DESC, record_id DESC) = 1
),
changed AS (
    SELECT store_id, candidates.region,
           coalesce(candidates.opening_date, listed.opening_date) AS opening_date,
           sent_at AS updated_at, if(listed.store_id IS NULL, 'INSERTED', 'UPDATED') AS merge_action
    FROM candidates LEFT JOIN store_register AS listed USING (store_id)
    WHERE listed.store_id IS NULL OR sent_at > listed.updated_at
)
SELECT * FROM changed
UNION ALL
SELECT store_id, region, opening_date, updated_at, 'KEPT'
FROM store_register ANTI JOIN changed USING (store_id)
