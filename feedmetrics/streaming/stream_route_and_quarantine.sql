SELECT line_id, route, region, visitors, reject_reason FROM accepted
UNION ALL
SELECT line_id, NULL, NULL, NULL, reject_reason FROM classified WHERE outcome = 'REJECTED'
