-- Issued IDs handed out more than once within a type.
SELECT entity_type, entity_id, count(*) AS n_issued, count(DISTINCT request_id) AS n_requests,
       min(request_id) AS first_request
FROM issued_ids
GROUP BY entity_type, entity_id
HAVING count(*) >= 2
