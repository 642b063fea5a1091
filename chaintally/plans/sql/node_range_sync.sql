-- What the node's last successful replies hold, per 100 block numbers.
WITH answers AS (
    SELECT block_number, rpc_method, body FROM checked_calls
    WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY block_number, rpc_method ORDER BY request_id DESC) = 1
), answered_hashes AS (
    SELECT lower(json_extract_string(body, '$.result.transactionHash')) AS tx_hash FROM checked_calls
    WHERE outcome = 'ok' AND rpc_method = 'eth_getTransactionReceipt'
), elements AS (
    SELECT block_number, unnest(txs) AS tx FROM node_blocks
), logs AS (
    SELECT block_number, unnest(json_extract(body, '$.result[*]')) AS log FROM answers WHERE rpc_method = 'eth_getLogs'
), facts AS (
    SELECT DISTINCT block_number, 'asked' AS fact FROM checked_calls
    UNION ALL SELECT block_number, 'block' FROM answers
              WHERE rpc_method = 'eth_getBlockByNumber' AND json_type(body, '$.result.transactions') = 'ARRAY'
    UNION ALL SELECT block_number, 'logs' FROM answers
              WHERE rpc_method = 'eth_getLogs' AND json_type(body, '$.result') = 'ARRAY'
    UNION ALL SELECT block_number, 'transaction' FROM elements
    UNION ALL SELECT block_number, 'receipt' FROM elements
              WHERE lower(tx ->> 'hash') IN (SELECT tx_hash FROM answered_hashes)
    UNION ALL SELECT block_number, 'transfer' FROM logs
              WHERE lower(log ->> 'address') = '0x5ab1e0c0ffee4d2f9b7a6c3e81d05f47a9c2b6e3'
                AND lower(log ->> '$.topics[0]') = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
)
SELECT block_number - (block_number % 100 + 100) % 100 AS first_block,
       count(*) FILTER (fact = 'asked') AS n_asked, count(*) FILTER (fact = 'block') AS n_blocks,
       count(*) FILTER (fact = 'logs') AS n_log_blocks, count(*) FILTER (fact = 'transaction') AS n_transactions,
       count(*) FILTER (fact = 'receipt') AS n_receipts, count(*) FILTER (fact = 'transfer') AS n_transfer_logs,
       n_blocks = n_asked AND n_log_blocks = n_asked AND n_receipts = n_transactions AS complete
FROM facts
GROUP BY first_block
