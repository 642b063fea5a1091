-- Every transaction of a current block, decoded, with the reason why it is invalid, if it is.
WITH elements AS (
    SELECT block_number, epoch, generate_subscripts(txs, 1) - 1 AS position, unnest(txs) AS tx FROM newest_blocks
), amounts AS (
    SELECT text, amount::HUGEINT AS amount
    FROM (SELECT text, lpad(ltrim(text[3:], '0'), 32, '0') AS digits,
                 (('0x' || digits[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digits[17:])::UBIGINT AS amount
          FROM (SELECT tx.value_wei AS text FROM elements UNION SELECT tx.gas_price FROM elements)
          WHERE regexp_full_match(lower(text), '0x0*[0-9a-f]{0,32}'))
    WHERE length(amount::VARCHAR) <= 38
)
SELECT e.block_number, epoch, position, lower(tx.tx_hash) AS tx_hash,
       lower(tx.from_address) AS from_address, lower(tx.to_address) AS to_address,
       (v.amount || 'e-18')::DOUBLE AS value, (p.amount || 'e-18')::DOUBLE AS gas_price, r.gas_used, r.succeeded,
       CASE WHEN epoch IS NULL THEN 'bad_block_time'
            WHEN NOT coalesce(regexp_full_match(lower(tx.tx_hash), '0x[0-9a-f]{64}'), false)
              OR NOT coalesce(regexp_full_match(lower(tx.from_address), '0x[0-9a-f]{40}'), false)
              OR NOT regexp_full_match(lower(tx.to_address), '0x[0-9a-f]{40}')
              OR v.amount IS NULL OR p.amount IS NULL THEN 'bad_field'
            WHEN r.tx_hash IS NULL THEN 'no_receipt'
            WHEN r.gas_used IS NULL THEN 'bad_receipt' END AS reason
FROM elements e
LEFT JOIN amounts v ON v.text = tx.value_wei
LEFT JOIN amounts p ON p.text = tx.gas_price
LEFT JOIN current_receipts r ON r.tx_hash = lower(tx.tx_hash)
