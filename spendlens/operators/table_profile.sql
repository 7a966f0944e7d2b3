-- Columns of the four input tables with type, row count and null count.
SELECT 'customer_rows' AS table_name, 1 AS column_position, 'id_cliente' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "id_cliente" IS NULL) AS null_count FROM customer_rows
UNION ALL
SELECT 'customer_rows' AS table_name, 2 AS column_position, 'nome' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "nome" IS NULL) AS null_count FROM customer_rows
UNION ALL
SELECT 'customer_rows' AS table_name, 3 AS column_position, 'idade' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "idade" IS NULL) AS null_count FROM customer_rows
UNION ALL
SELECT 'customer_rows' AS table_name, 4 AS column_position, 'email' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "email" IS NULL) AS null_count FROM customer_rows
UNION ALL
SELECT 'customer_rows' AS table_name, 5 AS column_position, 'estado' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "estado" IS NULL) AS null_count FROM customer_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 1 AS column_position, 'id_transacao' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "id_transacao" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 2 AS column_position, 'id_cliente' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "id_cliente" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 3 AS column_position, 'data' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "data" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 4 AS column_position, 'valor' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "valor" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 5 AS column_position, 'categoria' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "categoria" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'transaction_rows' AS table_name, 6 AS column_position, 'cidade' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "cidade" IS NULL) AS null_count FROM transaction_rows
UNION ALL
SELECT 'message_log' AS table_name, 1 AS column_position, 'key' AS column_name, 'binary' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "key" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'message_log' AS table_name, 2 AS column_position, 'value' AS column_name, 'binary' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "value" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'message_log' AS table_name, 3 AS column_position, 'topic' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "topic" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'message_log' AS table_name, 4 AS column_position, 'partition' AS column_name, 'int' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "partition" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'message_log' AS table_name, 5 AS column_position, 'offset' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "offset" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'message_log' AS table_name, 6 AS column_position, 'timestamp' AS column_name, 'timestamp' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "timestamp" IS NULL) AS null_count FROM message_log
UNION ALL
SELECT 'publish_requests' AS table_name, 1 AS column_position, 'request_id' AS column_name, 'bigint' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "request_id" IS NULL) AS null_count FROM publish_requests
UNION ALL
SELECT 'publish_requests' AS table_name, 2 AS column_position, 'topic' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "topic" IS NULL) AS null_count FROM publish_requests
UNION ALL
SELECT 'publish_requests' AS table_name, 3 AS column_position, 'body' AS column_name, 'string' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "body" IS NULL) AS null_count FROM publish_requests
UNION ALL
SELECT 'publish_requests' AS table_name, 4 AS column_position, 'received_at' AS column_name, 'timestamp' AS data_type, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE "received_at" IS NULL) AS null_count FROM publish_requests
