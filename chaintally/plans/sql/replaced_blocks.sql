-- Replaced block versions and the fate of their transactions.
WITH old AS (
    SELECT c.block_number, lower(c.block_hash) AS old_hash, lower(n.block_hash) AS new_hash,
           list_distinct([lower(tx.tx_hash) FOR tx IN c.txs]) AS hashes
    FROM chain_blocks c JOIN newest_blocks n USING (block_number)
    WHERE old_hash <> new_hash
    QUALIFY row_number() OVER (PARTITION BY c.block_number, old_hash ORDER BY c.fetched_at DESC) = 1
), homes AS (
    SELECT lower(tx.tx_hash) AS tx_hash, list(block_number) AS numbers
    FROM (SELECT block_number, unnest(txs) AS tx FROM newest_blocks)
    GROUP BY 1
)
SELECT block_number, old_hash, new_hash,
       count(tx_hash) FILTER (block_number IN numbers) AS n_stayed,
       count(tx_hash) FILTER (block_number NOT IN numbers) AS n_moved,
       count(tx_hash) FILTER (numbers IS NULL) AS n_dropped
FROM (SELECT *, unnest(list_append(coalesce(hashes, []), NULL)) AS tx_hash FROM old)
LEFT JOIN homes USING (tx_hash)
GROUP BY ALL
