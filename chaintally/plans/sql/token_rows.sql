-- The enriched rows with a transfer.
SELECT * FROM enriched_transactions WHERE log_value_usdt IS NOT NULL
