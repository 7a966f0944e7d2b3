-- Messages published more than once: same topic, key and body bytes.
SELECT topic, decode(key) AS key, decode(value) AS value, COUNT(*) AS copies,
       MIN("timestamp") AS first_timestamp, MAX("timestamp") AS last_timestamp
FROM message_log
GROUP BY topic, key, value
HAVING COUNT(*) > 1
