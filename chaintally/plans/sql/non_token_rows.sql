-- The enriched rows without a transfer.
SELECT * EXCLUDE (log_from_address, log_to_address, log_value_usdt)
FROM enriched_transactions
WHERE log_value_usdt IS NULL
