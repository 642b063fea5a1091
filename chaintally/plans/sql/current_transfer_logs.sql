-- The token's current transfer logs.
SELECT block_number, block_hash, log_index, tx_hash, topics, payload FROM transfer_events WHERE is_token
