-- The latest fetch of each receipt, decoded.
SELECT lower(r.tx_hash) AS tx_hash, block_number,
       CASE WHEN regexp_full_match(lower(gas_used), '0x0*[0-9a-f]{0,8}')
            THEN ('0x0' || ltrim(gas_used[3:], '0'))::BIGINT END AS gas_used,
       CASE lower(tx_status) WHEN '0x1' THEN true WHEN '0x0' THEN false END AS succeeded, fetched_at
FROM tx_receipts r
QUALIFY row_number() OVER (PARTITION BY lower(r.tx_hash) ORDER BY fetched_at DESC, r.tx_hash) = 1
