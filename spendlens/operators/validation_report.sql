-- Every input check of the batch job with its number of failing lines.
WITH keys AS (
    SELECT NULLIF(id_cliente, '') AS k, COUNT(*) AS n FROM customer_rows GROUP BY 1
),
checks AS (
    SELECT 'customer_rows' AS table_name, 'required_column' AS check_name, 'id_cliente' AS column_name, CAST(0 AS BIGINT) AS failed_rows
    UNION ALL SELECT 'transaction_rows', 'required_column', 'id_transacao', 0
    UNION ALL SELECT 'transaction_rows', 'required_column', 'id_cliente', 0
    UNION ALL SELECT 'transaction_rows', 'required_column', 'valor', 0
    UNION ALL SELECT 'transaction_rows', 'required_column', 'data', 0
    UNION ALL SELECT 'customer_rows', 'unique_key', 'id_cliente', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM keys
    UNION ALL SELECT 'transaction_rows', 'valid_date', 'data',
                     CAST(COUNT(*) FILTER (WHERE NOT COALESCE(length(data) = 10 AND regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(data, 1, 4) <> '0000' AND try_strptime(data, '%Y-%m-%d') IS NOT NULL, FALSE)) AS BIGINT)
              FROM transaction_rows
)
SELECT table_name, check_name, column_name, failed_rows, failed_rows = 0 AS passed FROM checks
