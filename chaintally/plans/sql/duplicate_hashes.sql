-- The ten most repeated hashes.
SELECT *
FROM (SELECT transaction_hash, count(*) AS n_transactions FROM enriched_transactions GROUP BY ALL)
WHERE n_transactions >= 2
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
