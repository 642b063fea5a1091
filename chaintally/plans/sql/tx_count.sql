-- The number of enriched rows.
SELECT count(*) AS n_total_transactions FROM enriched_transactions
