-- The ten busiest local seconds.
SELECT *
FROM (SELECT "timestamp", count(*) AS n_transactions FROM enriched_transactions GROUP BY ALL)
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
