-- Each day's ten most frequent addresses per role.
WITH seen AS (
    SELECT "timestamp"::DATE AS day, 'tx_from' AS role, tx_from_address AS address FROM enriched_transactions
    UNION ALL SELECT "timestamp"::DATE, 'tx_to', tx_to_address FROM enriched_transactions
    UNION ALL SELECT "timestamp"::DATE, 'log_from', log_from_address FROM token_rows
    UNION ALL SELECT "timestamp"::DATE, 'log_to', log_to_address FROM token_rows
)
SELECT day, role,
       row_number() OVER (PARTITION BY day, role ORDER BY count(*) DESC, address NULLS LAST)::INT AS position,
       address, count(*) AS n_transactions
FROM seen
GROUP BY day, role, address
HAVING count(*) >= 2
QUALIFY position <= 10
