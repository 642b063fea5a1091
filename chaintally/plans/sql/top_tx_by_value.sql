-- The ten rows with the most eth.
SELECT block_number, "timestamp", transaction_hash, tx_from_address, tx_to_address, tx_value_eth
FROM enriched_transactions
ORDER BY 6 DESC, 1, 2, 3, 4, 5 NULLS LAST
LIMIT 10
