-- The token's valid transfers in the node's replies.
WITH answers AS (
    SELECT block_number, body FROM checked_calls
    WHERE outcome = 'ok' AND rpc_method = 'eth_getLogs'
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY request_id DESC) = 1
), logs AS (
    SELECT block_number, lower(log ->> 'address') AS contract_address, lower(log ->> '$.topics[0]') AS topic,
           lower(log ->> '$.topics[1]') AS sender, lower(log ->> '$.topics[2]') AS receiver,
           log ->> 'data' AS payload, lower(log ->> 'transactionHash') AS tx_hash
    FROM (SELECT block_number, unnest(json_extract(body, '$.result[*]')) AS log FROM answers)
), amounts AS (
    SELECT text, amount::HUGEINT AS amount
    FROM (SELECT text, lpad(ltrim(text[3:], '0'), 32, '0') AS digits,
                 (('0x' || digits[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digits[17:])::UBIGINT AS amount
          FROM (SELECT DISTINCT payload AS text FROM logs)
          WHERE regexp_full_match(lower(text), '0x0*[0-9a-f]{0,32}'))
    WHERE length(amount::VARCHAR) <= 38
)
SELECT block_number, epoch AS "timestamp", '0x' || sender[27:] AS from_address, '0x' || receiver[27:] AS to_address,
       (amount // 10000 + (amount % 10000 > 5000 OR amount % 20000 = 15000)::INT)::DECIMAL(36, 0) * 0.01
           AS value_usdt,
       tx_hash[3:] AS transaction_hash
FROM logs
JOIN node_blocks USING (block_number)
JOIN amounts ON text = payload
WHERE contract_address = '0x5ab1e0c0ffee4d2f9b7a6c3e81d05f47a9c2b6e3'
  AND topic = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
  AND epoch IS NOT NULL AND regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
  AND regexp_full_match(sender, '0x[0-9a-f]{64}') AND regexp_full_match(receiver, '0x[0-9a-f]{64}')
