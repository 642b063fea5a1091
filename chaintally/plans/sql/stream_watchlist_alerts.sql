-- Every fetched transaction or token transfer that touches a listed address.
WITH offers AS (
    SELECT tx.tx_hash, unnest(['tx_from', 'tx_to']) AS role, unnest([tx.from_address, tx.to_address]) AS text,
           42 AS size
    FROM (SELECT unnest(txs) AS tx FROM chain_blocks)
    UNION ALL
    SELECT tx_hash, unnest(['log_from', 'log_to']), unnest([topics[2], topics[3]]), 66
    FROM event_logs
    WHERE lower(contract_address) = '0x5ab1e0c0ffee4d2f9b7a6c3e81d05f47a9c2b6e3'
      AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
)
SELECT DISTINCT lower(tx_hash[3:]) AS transaction_hash, role, address
FROM offers JOIN listed_addresses ON address = '0x' || lower(right(text, 40))
WHERE regexp_full_match(lower(tx_hash), '0x[0-9a-f]{64}')
  AND regexp_full_match(lower(text), '0x[0-9a-f]*') AND length(text) = size
