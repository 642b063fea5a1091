-- The raw transactions of the ten newest block numbers.
SELECT block_number, depth, position, block_time, tx.*
FROM (SELECT block_number, (SELECT max(block_number) FROM chain_blocks) - block_number AS depth,
             generate_subscripts(txs, 1) - 1 AS position, block_time, unnest(txs) AS tx
      FROM newest_blocks)
WHERE depth < 10
