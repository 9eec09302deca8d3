-- Records, distinct offsets, offset range and last producer time per topic partition.
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT "offset") AS n_distinct,
       min("offset") AS first_offset, max("offset") AS last_offset, max("timestamp") AS last_ts
FROM command_records
GROUP BY topic, "partition"
