-- Distinct topics holding messages.
SELECT DISTINCT topic FROM message_log WHERE topic IS NOT NULL
