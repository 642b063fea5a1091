-- The ten rows with the highest fee.
SELECT transaction_hash, tx_value_eth, tx_gas_price_eth, tx_gas_used, tx_gas_fee_eth
FROM enriched_transactions
ORDER BY 5 DESC, 1, 2, 3, 4 NULLS LAST
LIMIT 10
