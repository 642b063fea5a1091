-- The stored transactions after the node's are merged in.
SELECT n.*, CASE WHEN EXISTS (SELECT 1 FROM ingest_transactions t
                              WHERE t.block_number = n.block_number AND t.transaction_hash = n.transaction_hash)
                 THEN 'replaced' ELSE 'inserted' END AS merge_action
FROM node_fetch_transactions n
UNION ALL
SELECT t.*, 'kept' FROM ingest_transactions t ANTI JOIN node_fetch_transactions USING (block_number, transaction_hash)
