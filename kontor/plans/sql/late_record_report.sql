-- Records older than some record at a smaller offset of their partition, with the lateness.
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM command_records),
h AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM d)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h
WHERE "timestamp" < high
