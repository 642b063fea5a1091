-- Hashes whose first usable receipt came over ten minutes after their first block, or never.
WITH seen AS (
    SELECT lower(tx.tx_hash) AS tx_hash, min(fetched_at) AS seen_at
    FROM (SELECT unnest(txs) AS tx, fetched_at FROM chain_blocks)
    GROUP BY 1
), answered AS (
    SELECT lower(tx_hash) AS tx_hash, min(fetched_at) AS receipt_at
    FROM tx_receipts
    WHERE regexp_full_match(lower(gas_used), '0x0*[0-9a-f]{0,8}')
    GROUP BY 1
)
SELECT tx_hash[3:] AS transaction_hash, seen_at, receipt_at
FROM seen LEFT JOIN answered USING (tx_hash)
WHERE regexp_full_match(tx_hash, '0x[0-9a-f]{64}')
  AND (receipt_at IS NULL OR epoch_us(receipt_at) - epoch_us(seen_at) > 600000000)
