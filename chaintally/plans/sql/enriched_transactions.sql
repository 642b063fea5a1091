-- Transactions with their transfers.
SELECT t.*, l.from_address AS log_from_address, l.to_address AS log_to_address, l.value_usdt AS log_value_usdt
FROM rounded_transactions t
LEFT JOIN ingest_token_transfers l
  ON l.transaction_hash = t.transaction_hash AND l.block_number = t.block_number AND l."timestamp" = t.unix_timestamp
