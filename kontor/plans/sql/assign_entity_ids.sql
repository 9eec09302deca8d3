-- Markets then selections paired by position with market IDs then selection IDs.
WITH e AS (SELECT *, row_number() OVER (ORDER BY CASE entity_type WHEN 'market' THEN 1 ELSE 2 END,
                                                 list_pos) AS k
           FROM entities WHERE entity_type IN ('market', 'selection')),
i AS (SELECT entity_type AS id_type, entity_id,
             row_number() OVER (ORDER BY CASE entity_type WHEN 'market' THEN 1 ELSE 2 END,
                                         request_id, batch_no, slot) AS k
      FROM issued_ids WHERE entity_type IN ('market', 'selection')),
p AS (SELECT e.entity_type, e.id, e.name, e.list_pos, i.entity_id, i.id_type FROM e JOIN i USING (k))
SELECT entity_type, id, name, max(list_pos) AS list_pos, arg_max(entity_id, list_pos) AS entity_id,
       arg_max(id_type, list_pos) AS id_type
FROM p
GROUP BY entity_type, id, name
