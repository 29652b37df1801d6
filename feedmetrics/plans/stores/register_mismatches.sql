SELECT store_id, accepted.region,
       CASE WHEN listed.store_id IS NULL THEN 'UNLISTED'
            WHEN listed.region IS NULL THEN 'NO_REGION'
            ELSE 'OTHER_REGION' END AS finding,
       listed.region AS register_region, count(*) AS record_count
FROM accepted LEFT JOIN store_register AS listed USING (store_id)
WHERE accepted.region IS DISTINCT FROM listed.region
GROUP BY ALL
UNION ALL
SELECT store_id, NULL, 'SILENT', region, 0 FROM store_register ANTI JOIN accepted USING (store_id)
