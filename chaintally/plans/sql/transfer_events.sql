-- The current transfer logs of all contracts, without those of replaced blocks.
SELECT l.block_number, lower(l.block_hash) AS block_hash, log_index, lower(contract_address) AS contract_address,
       lower(tx_hash) AS tx_hash, [lower(topic) FOR topic IN topics] AS topics, lower(payload) AS payload,
       b.block_number IS NOT NULL AS has_block, b.epoch,
       lower(contract_address) = '0x5ab1e0c0ffee4d2f9b7a6c3e81d05f47a9c2b6e3' AS is_token
FROM (SELECT * FROM event_logs
      QUALIFY row_number() OVER (PARTITION BY lower(block_hash), log_index ORDER BY fetched_at DESC, block_hash) = 1) l
LEFT JOIN newest_blocks b ON b.block_number = l.block_number
WHERE lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
  AND (b.block_hash IS NULL OR lower(b.block_hash) = lower(l.block_hash))
