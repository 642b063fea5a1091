-- The rows that each listed address sent.
SELECT tx_from_address, count(*) AS n_transactions
FROM enriched_transactions JOIN listed_addresses ON address = tx_from_address
GROUP BY ALL
ORDER BY 2 DESC, 1
