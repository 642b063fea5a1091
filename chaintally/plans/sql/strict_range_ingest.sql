-- The status of each range of ten blocks.
WITH ranges AS (
    SELECT block_number // 10 * 10 AS first_block FROM chain_blocks
    UNION SELECT block_number // 10 * 10 FROM invalid_records
), faults AS (
    SELECT block_number // 10 * 10 AS first_block, block_number AS failed_block,
           concat_ws(' ', 'block ' || block_number || ': invalid', entity, tx_hash, '(' || reason || ')') AS message
    FROM invalid_records
    QUALIFY row_number() OVER (PARTITION BY first_block ORDER BY entity = 'log', block_number, message) = 1
)
SELECT first_block, CASE WHEN failed_block IS NULL THEN 'done' ELSE 'failed' END AS status,
       failed_block, message AS error_message,
       (SELECT count(*) FROM ingest_transactions
        WHERE block_number // 10 * 10 = first_block AND failed_block IS NULL) AS n_transactions,
       (SELECT count(*) FROM ingest_token_transfers
        WHERE block_number // 10 * 10 = first_block AND failed_block IS NULL) AS n_transfers
FROM ranges LEFT JOIN faults USING (first_block)
