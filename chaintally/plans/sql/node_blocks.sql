-- The last successful reply for each block.
SELECT block_number, json_extract(body, '$.result.transactions[*]') AS txs,
       json_extract_string(body, '$.result.timestamp') AS block_time,
       CASE WHEN regexp_full_match(lower(block_time), '0x0*[0-9a-f]{0,8}')
            THEN ('0x0' || ltrim(block_time[3:], '0'))::BIGINT END AS epoch
FROM checked_calls
WHERE outcome = 'ok' AND rpc_method = 'eth_getBlockByNumber'
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY request_id DESC) = 1
