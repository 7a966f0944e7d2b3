-- Every known topic with its message count and offset span, zero when empty.
WITH p AS (
    SELECT topic, "partition", COUNT(*) AS n, MIN("offset") AS lo, MAX("offset") AS hi
    FROM message_log
    GROUP BY topic, "partition"
),
counts AS (
    SELECT topic, SUM(n) AS message_count, SUM(hi - lo + 1) AS offset_span FROM p GROUP BY topic
)
SELECT COALESCE(k.topic, counts.topic) AS topic,
       k.partitions AS partition_count,
       CAST(COALESCE(counts.message_count, 0) AS BIGINT) AS message_count,
       CAST(COALESCE(counts.offset_span, 0) AS BIGINT) AS offset_span,
       now() AS observed_at
FROM topic_catalog AS k
FULL OUTER JOIN counts ON k.topic = counts.topic
