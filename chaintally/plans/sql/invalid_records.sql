-- The rejected blocks, transactions and transfer logs.
SELECT 'block' AS entity, block_number, NULL::BIGINT AS position, NULL::VARCHAR AS tx_hash,
       CASE WHEN epoch IS NULL THEN 'bad_block_time' ELSE 'no_txs' END AS reason
FROM newest_blocks WHERE epoch IS NULL OR txs IS NULL
UNION ALL
SELECT 'transaction', block_number, position, tx_hash, reason FROM checked_transactions WHERE reason IS NOT NULL
UNION ALL
SELECT 'log', block_number, log_index, tx_hash, reason FROM checked_logs WHERE is_token AND reason IS NOT NULL
