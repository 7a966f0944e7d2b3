-- Customer ids on two or more lines, with line and version counts.
WITH versions AS (
    SELECT NULLIF(id_cliente, '') AS k, id_cliente, nome, idade, email, estado, COUNT(*) AS n
    FROM customer_rows
    GROUP BY ALL
)
SELECT k AS customer_id, CAST(SUM(n) AS BIGINT) AS line_count, COUNT(*) AS version_count
FROM versions
GROUP BY k
HAVING SUM(n) > 1
