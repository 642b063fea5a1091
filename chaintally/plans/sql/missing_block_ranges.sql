-- Runs of absent or damaged numbers, found by listing every number.
WITH numbers AS (
    SELECT unnest(generate_series(min(block_number), max(block_number))) AS number FROM chain_blocks
), wanting AS (
    SELECT number, block_number, number - row_number() OVER (ORDER BY number) AS run
    FROM numbers LEFT JOIN newest_blocks ON block_number = number
    WHERE epoch IS NULL OR txs IS NULL
)
SELECT min(number) AS first_block, max(number) AS last_block,
       count(*) - count(block_number) AS n_absent, count(block_number) AS n_damaged
FROM wanting
GROUP BY run
