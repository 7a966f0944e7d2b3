-- The newest 50 messages of each topic by timestamp, partition and offset.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rank
    FROM message_log
)
SELECT topic, CAST(rank AS INTEGER) AS rank, "partition" AS partition, "offset" AS offset, "timestamp" AS timestamp,
       decode(key) AS key, decode(value) AS value
FROM ranked
WHERE rank <= 50
