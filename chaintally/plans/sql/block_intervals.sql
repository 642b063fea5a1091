-- The time since the previous block with a valid transaction.
SELECT *, lag(unix_timestamp) OVER chain AS unix_prev_timestamp,
       unix_timestamp - lag(unix_timestamp, 1, unix_timestamp) OVER chain AS time_diff_in_seconds
FROM (SELECT DISTINCT block_number, "timestamp", unix_timestamp FROM rounded_transactions)
WINDOW chain AS (ORDER BY block_number)
ORDER BY block_number
