-- Block and log calls without a success, and failed receipt calls of blocks that lack a receipt.
WITH incomplete AS (
    SELECT block_number
    FROM (SELECT block_number, lower(unnest(txs) ->> 'hash') AS tx_hash FROM node_blocks)
    ANTI JOIN (SELECT lower(body ->> '$.result.transactionHash') AS tx_hash FROM checked_calls
               WHERE outcome = 'ok' AND rpc_method = 'eth_getTransactionReceipt') USING (tx_hash)
    WHERE regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
)
SELECT block_number, rpc_method
FROM checked_calls
GROUP BY block_number, rpc_method
HAVING CASE WHEN rpc_method = 'eth_getTransactionReceipt'
            THEN bool_or(outcome <> 'ok') AND block_number IN (SELECT block_number FROM incomplete)
            ELSE bool_and(outcome <> 'ok') END
