-- The valid transactions in the node's replies.
WITH elements AS (
    SELECT block_number, epoch, lower(tx ->> 'hash') AS tx_hash, lower(tx ->> 'from') AS from_address,
           lower(tx ->> 'to') AS to_address, tx ->> 'value' AS value_wei, tx ->> 'gasPrice' AS price_wei
    FROM (SELECT block_number, epoch, unnest(txs) AS tx FROM node_blocks)
), receipts AS (
    SELECT lower(body ->> '$.result.transactionHash') AS tx_hash, body ->> '$.result.gasUsed' AS gas,
           CASE WHEN regexp_full_match(lower(gas), '0x0*[0-9a-f]{0,8}')
                THEN ('0x0' || ltrim(gas[3:], '0'))::BIGINT END AS gas_used
    FROM checked_calls
    WHERE outcome = 'ok' AND rpc_method = 'eth_getTransactionReceipt'
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY request_id DESC) = 1
), amounts AS (
    SELECT text, amount::HUGEINT AS amount
    FROM (SELECT text, lpad(ltrim(text[3:], '0'), 32, '0') AS digits,
                 (('0x' || digits[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digits[17:])::UBIGINT AS amount
          FROM (SELECT value_wei AS text FROM elements UNION SELECT price_wei FROM elements)
          WHERE regexp_full_match(lower(text), '0x0*[0-9a-f]{0,32}'))
    WHERE length(amount::VARCHAR) <= 38
)
SELECT block_number, epoch AS "timestamp", from_address, to_address, (v.amount || 'e-18')::DOUBLE AS value,
       tx_hash[3:] AS transaction_hash, (p.amount || 'e-18')::DOUBLE AS gas_price, gas_used,
       gas_price * gas_used AS gas_fee
FROM elements
JOIN receipts USING (tx_hash)
JOIN amounts v ON v.text = value_wei
JOIN amounts p ON p.text = price_wei
WHERE epoch IS NOT NULL AND gas_used IS NOT NULL AND regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
  AND regexp_full_match(from_address, '0x[0-9a-f]{40}')
  AND (to_address IS NULL OR regexp_full_match(to_address, '0x[0-9a-f]{40}'))
