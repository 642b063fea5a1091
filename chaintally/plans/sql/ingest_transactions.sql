-- The valid transactions.
SELECT block_number, epoch AS "timestamp", from_address, to_address, value, tx_hash[3:] AS transaction_hash,
       gas_price, gas_used, gas_price * gas_used AS gas_fee
FROM checked_transactions
WHERE reason IS NULL
