-- The size and extent of the five views.
SELECT 'transactions' AS view_name, count(*) AS n_rows, count(DISTINCT block_number) AS n_blocks,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM ingest_transactions
UNION ALL
SELECT 'token_transfers', count(*), count(DISTINCT block_number), min(block_number), max(block_number)
FROM ingest_token_transfers
UNION ALL
SELECT 'enriched', count(*), count(DISTINCT block_number), min(block_number), max(block_number)
FROM enriched_transactions
UNION ALL
SELECT 'token_rows', count(*), count(DISTINCT block_number), min(block_number), max(block_number)
FROM token_rows
UNION ALL
SELECT 'block_times', count(*), count(DISTINCT block_number), min(block_number), max(block_number)
FROM block_intervals
