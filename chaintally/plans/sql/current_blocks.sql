-- The header of each current block.
SELECT block_number, lower(block_hash) AS block_hash, epoch AS unix_timestamp, len(txs) AS n_transactions, fetched_at,
       (SELECT count(DISTINCT c.fetched_at) FROM chain_blocks c WHERE c.block_number = b.block_number) AS n_fetches
FROM newest_blocks b
