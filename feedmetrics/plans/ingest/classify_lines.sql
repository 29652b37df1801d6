SELECT line_id, if(outcome = 'IGNORED', NULL, len(fields))::INT AS n_fields, outcome, reject_reason,
       if(outcome = 'ACCEPTED', store_id, NULL) AS store_id,
       if(outcome = 'ACCEPTED', region, NULL) AS region,
       if(outcome = 'ACCEPTED', visitors, NULL) AS visitors
FROM classified
