-- The ten local seconds with the most transfers.
SELECT *
FROM (SELECT "timestamp", count(*) AS n_transactions FROM token_rows GROUP BY ALL)
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
