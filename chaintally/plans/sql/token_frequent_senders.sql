-- The ten most frequent token senders.
SELECT *
FROM (SELECT log_from_address, count(*) AS n_transactions FROM token_rows GROUP BY ALL)
WHERE n_transactions >= 2
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
