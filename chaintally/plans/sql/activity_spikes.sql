-- Each block against the mean of the 100 before it.
SELECT *, avg(n_transactions) OVER (ORDER BY block_number ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS baseline,
       coalesce(n_transactions > 2 * baseline, false) AS is_spike
FROM (SELECT block_number, count(*) AS n_transactions FROM ingest_transactions GROUP BY block_number)
