-- The transfers without a transaction.
SELECT l.*, CASE WHEN l.transaction_hash IN (SELECT transaction_hash FROM ingest_transactions)
                 THEN 'other_block' ELSE 'no_transaction' END AS reason
FROM ingest_token_transfers l
ANTI JOIN ingest_transactions t USING (transaction_hash, block_number, "timestamp")
