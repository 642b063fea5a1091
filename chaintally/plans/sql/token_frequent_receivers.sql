-- The ten most frequent token receivers.
SELECT *
FROM (SELECT log_to_address, count(*) AS n_transactions FROM token_rows GROUP BY ALL)
WHERE n_transactions >= 2
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
