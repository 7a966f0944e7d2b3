-- Age band of each customer line.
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
)
SELECT customer_id, age, age_band FROM cb
