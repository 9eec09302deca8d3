-- Per entity type, the k-th listed entity with the k-th issued ID; a repeated entity keeps its last pairing.
WITH e AS (SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY list_pos) AS k FROM entities),
i AS (SELECT entity_type, entity_id,
             row_number() OVER (PARTITION BY entity_type ORDER BY request_id, batch_no, slot) AS k
      FROM issued_ids),
p AS (SELECT e.entity_type, e.id, e.name, e.list_pos, i.entity_id FROM e JOIN i USING (entity_type, k))
SELECT entity_type, id, name, max(list_pos) AS list_pos, arg_max(entity_id, list_pos) AS entity_id
FROM p
GROUP BY entity_type, id, name
