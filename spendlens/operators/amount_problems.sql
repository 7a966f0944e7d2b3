-- Transaction lines whose amount does not read as a decimal number, with the reason.
WITH v AS (SELECT id_transacao, valor, trim(valor) AS t FROM transaction_rows),
r AS (
    SELECT id_transacao AS transaction_id, valor AS raw_amount,
           CASE WHEN valor IS NULL OR t = '' THEN 'missing'
                WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?') THEN NULL
                WHEN lower(t) IN ('nan', '-nan', '+nan') THEN 'not_a_number'
                WHEN contains(t, '$') THEN 'currency'
                WHEN regexp_full_match(t, '[+-]?[0-9.]*[0-9],[0-9]+') THEN 'local_notation'
                ELSE 'other' END AS reason
    FROM v
)
SELECT * FROM r WHERE reason IS NOT NULL
