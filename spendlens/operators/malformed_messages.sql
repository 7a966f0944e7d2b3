-- Transaction messages whose body is not a JSON object, with the reason.
WITH raw AS (
    SELECT "partition" AS "partition", "offset" AS "offset", value FROM message_log WHERE topic = 'transacoes'
),
r AS (
    SELECT "partition", "offset",
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN NOT json_valid(decode(value)) THEN 'not_json'
                WHEN json_type(decode(value)) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM raw
)
SELECT * FROM r WHERE reason IS NOT NULL
