-- The number of matched transfers.
SELECT count(*) AS n_total_transactions FROM token_rows
