-- Transaction lines whose date is missing or not a strict yyyy-MM-dd day.
SELECT id_transacao AS transaction_id, data AS raw_date
FROM transaction_rows
WHERE NOT COALESCE(length(data) = 10 AND regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(data, 1, 4) <> '0000' AND try_strptime(data, '%Y-%m-%d') IS NOT NULL, FALSE)
