-- Markets then selections, each in list order, numbered from 1; repeats kept.
WITH ranked AS (SELECT *, CASE entity_type WHEN 'market' THEN 1 WHEN 'selection' THEN 2 END AS source_rank
                FROM entities)
SELECT row_number() OVER (ORDER BY source_rank, list_pos) AS position, source_rank, entity_type, id,
       name, list_pos
FROM ranked
WHERE source_rank IS NOT NULL
