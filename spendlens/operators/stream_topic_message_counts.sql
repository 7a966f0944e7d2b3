-- Message count and offset range per topic and partition of the whole log.
SELECT topic, "partition" AS partition, COUNT(*) AS message_count,
       MIN("offset") AS min_offset, MAX("offset") AS max_offset
FROM message_log
GROUP BY topic, "partition"
