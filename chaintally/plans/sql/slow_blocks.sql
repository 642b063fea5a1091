-- The blocks with a gap above twelve seconds.
SELECT * EXCLUDE (time_diff_in_seconds) FROM block_intervals WHERE time_diff_in_seconds > 12 ORDER BY block_number
