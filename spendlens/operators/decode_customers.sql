-- Customer topic bodies decoded to the five customer fields.
WITH raw AS (SELECT decode(value) AS v FROM message_log WHERE topic = 'clientes'),
obj AS (SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw)
SELECT json_extract_string(j, '$.id_cliente') AS customer_id,
       json_extract_string(j, '$.nome') AS name,
       CASE WHEN json_type(j, '$.idade') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(j, '$.idade') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(j, '$.idade') AS INTEGER) END AS age,
       json_extract_string(j, '$.email') AS email,
       json_extract_string(j, '$.estado') AS state
FROM obj
