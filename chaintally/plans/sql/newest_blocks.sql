-- The latest fetch of each block, with its decoded time.
SELECT *,
       CASE WHEN regexp_full_match(lower(block_time), '0x0*[0-9a-f]{0,8}')
            THEN ('0x0' || ltrim(block_time[3:], '0'))::BIGINT END AS epoch
FROM chain_blocks
QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY fetched_at DESC) = 1
