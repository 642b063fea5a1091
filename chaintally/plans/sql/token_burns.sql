-- The transfers to the zero address from any other.
SELECT count(*) FILTER (log_to_address = '0x' || repeat('0', 40) AND log_from_address <> log_to_address)
           AS n_burning_logs
FROM token_rows
