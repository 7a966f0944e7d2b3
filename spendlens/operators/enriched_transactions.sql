-- Transactions joined to customers with calendar and age band columns.
WITH c AS (
    SELECT NULLIF(id_cliente, '') AS customer_id,
           nome AS name,
           CASE WHEN regexp_full_match(trim(idade), '-?[0-9]+') THEN TRY_CAST(trim(idade) AS INTEGER) END AS age,
           email,
           estado AS state
    FROM customer_rows
),
cb AS (
    SELECT *, CASE WHEN age < 30 THEN 'jovem' WHEN age < 60 THEN 'adulto' ELSE 'idoso' END AS age_band
    FROM c
),
t0 AS (
    SELECT id_transacao AS transaction_id,
           NULLIF(id_cliente, '') AS customer_id,
           CASE WHEN regexp_full_match(trim(valor), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(trim(valor) AS DECIMAL(38, 18)) END AS exact_amount,
           CASE WHEN length(data) = 10 AND regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(data, 1, 4) <> '0000'
                THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS date,
           categoria AS category,
           cidade AS city
    FROM transaction_rows
),
t AS (
    SELECT *, CAST(exact_amount AS DOUBLE) AS amount, round(exact_amount, 2) AS cents,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
    FROM t0
),
j AS (SELECT t.*, cb.name, cb.age, cb.email, cb.state, cb.age_band FROM t JOIN cb ON t.customer_id = cb.customer_id)
SELECT transaction_id, customer_id, amount, date, category, city, name, age, email, state, year, month, age_band
FROM j
