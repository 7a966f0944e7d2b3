-- Transaction ids on two or more lines, telling repeats from conflicting versions.
WITH versions AS (
    SELECT id_transacao, id_cliente, data, valor, categoria, cidade, COUNT(*) AS n
    FROM transaction_rows
    GROUP BY ALL
)
SELECT id_transacao AS transaction_id, CAST(SUM(n) AS BIGINT) AS line_count, COUNT(*) AS version_count
FROM versions
GROUP BY id_transacao
HAVING SUM(n) > 1
