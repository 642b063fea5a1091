-- Every payment between two distinct, non-zero addresses.
SELECT *
FROM (SELECT 'eth' AS asset, from_address, to_address, "timestamp" AS moment, transaction_hash,
             value AS amount, 0::DECIMAL(38, 2) AS exact
      FROM ingest_transactions
      UNION ALL
      SELECT 'usdt', log_from_address, log_to_address, unix_timestamp, transaction_hash,
             log_value_usdt::VARCHAR::DOUBLE, log_value_usdt
      FROM token_rows)
WHERE amount <> 0 AND from_address <> to_address AND '0x' || repeat('0', 40) NOT IN (from_address, to_address)
