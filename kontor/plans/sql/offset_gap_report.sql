-- Ranges of missing offsets between consecutive distinct offsets of each topic partition.
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM command_records),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing,
       nxt - "offset" - 1 AS n_missing
FROM n
WHERE nxt > "offset" + 1
