-- The ten most frequent receivers.
SELECT *
FROM (SELECT tx_to_address, count(*) AS n_transactions FROM enriched_transactions GROUP BY ALL)
WHERE n_transactions >= 2
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
