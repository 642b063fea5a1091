-- Gaps above twelve seconds between non-empty blocks with a usable time.
SELECT block_number, epoch AS unix_timestamp, lag(block_number) OVER chain AS prev_block_number,
       epoch - lag(epoch) OVER chain AS time_diff_in_seconds
FROM newest_blocks
WHERE epoch IS NOT NULL AND len(txs) > 0
WINDOW chain AS (ORDER BY block_number)
QUALIFY time_diff_in_seconds > 12
