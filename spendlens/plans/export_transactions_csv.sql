-- The transaction lines, exactly as exported.
SELECT id_transacao, id_cliente, data, valor, categoria, cidade FROM transaction_rows
