-- The ten largest transfers.
SELECT block_number, "timestamp", transaction_hash, log_from_address, log_to_address, log_value_usdt
FROM token_rows
ORDER BY 6 DESC, 1, 2, 3, 4, 5 NULLS LAST
LIMIT 10
