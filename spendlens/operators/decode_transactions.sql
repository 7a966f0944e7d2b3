-- Transaction topic bodies decoded to the six transaction fields.
WITH raw AS (
    SELECT "partition" AS "partition", "offset" AS "offset", "timestamp" AS "timestamp", key, decode(value) AS v
    FROM message_log
    WHERE topic = 'transacoes'
),
obj AS (
    SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw
),
d AS (
    SELECT "partition", "offset", "timestamp", key, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.id_transacao') AS transaction_id,
           json_extract_string(j, '$.id_cliente') AS customer_id,
           CASE WHEN json_type(j, '$.valor') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.valor') AS DOUBLE) END AS amount,
           json_extract_string(j, '$.data') AS date,
           json_extract_string(j, '$.categoria') AS category,
           json_extract_string(j, '$.cidade') AS city
    FROM obj
),
dc AS (
    SELECT *, CASE WHEN isfinite(amount) THEN round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 18)), 2) END AS cents,
           CASE WHEN length(date) = 10 AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
                THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
    FROM d
)
SELECT transaction_id, customer_id, amount, date, category, city FROM d
