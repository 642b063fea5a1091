-- The rows that each listed address received.
SELECT tx_to_address, count(*) AS n_transactions
FROM enriched_transactions JOIN listed_addresses ON address = tx_to_address
GROUP BY ALL
ORDER BY 2 DESC, 1
