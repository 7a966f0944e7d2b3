-- Per topic: partitions seen, messages and the broker's offset span.
WITH p AS (
    SELECT topic, "partition", COUNT(*) AS n, MIN("offset") AS lo, MAX("offset") AS hi
    FROM message_log
    GROUP BY topic, "partition"
)
SELECT topic, COUNT(*) AS partition_count, CAST(SUM(n) AS BIGINT) AS message_count,
       CAST(SUM(hi - lo + 1) AS BIGINT) AS offset_span
FROM p
GROUP BY topic
