-- The token's valid transfers, rounded half-even to cents.
SELECT block_number, epoch AS "timestamp", from_address, to_address,
       (units // 10000 + (units % 10000 > 5000 OR units % 20000 = 15000)::INT)::DECIMAL(36, 0) * 0.01 AS value_usdt,
       tx_hash[3:] AS transaction_hash
FROM checked_logs
WHERE is_token AND reason IS NULL
