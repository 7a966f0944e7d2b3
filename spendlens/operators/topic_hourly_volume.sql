-- Messages and body bytes per topic and UTC clock hour.
SELECT topic, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start,
       COUNT(*) AS message_count, CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM message_log
GROUP BY 1, 2
