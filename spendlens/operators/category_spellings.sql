-- Every spelling of a category in the export and on the transaction topic, with counts and folded form.
WITH raw AS (SELECT decode(value) AS v FROM message_log WHERE topic = 'transacoes'),
topic AS (
    SELECT 'topic' AS source, json_extract_string(v, '$.categoria') AS category
    FROM raw
    WHERE json_valid(v) AND json_type(v) = 'OBJECT'
),
csv AS (SELECT 'csv' AS source, categoria AS category FROM transaction_rows),
counted AS (
    SELECT source, category, COUNT(*) AS row_count
    FROM (SELECT * FROM csv UNION ALL SELECT * FROM topic)
    GROUP BY source, category
)
SELECT source, category, row_count,
       lower(strip_accents(regexp_replace(category, '^\s+|\s+$', '', 'g'))) AS folded
FROM counted
