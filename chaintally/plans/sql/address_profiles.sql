-- What each address sent and received.
WITH sides AS (
    SELECT from_address AS address, "timestamp" AS seen, value AS sent, gas_fee FROM ingest_transactions
    UNION ALL BY NAME SELECT to_address AS address, "timestamp" AS seen, value AS received FROM ingest_transactions
    UNION ALL BY NAME SELECT log_from_address AS address, unix_timestamp AS seen, 1 AS token_sent FROM token_rows
    UNION ALL BY NAME SELECT log_to_address AS address, unix_timestamp AS seen, 1 AS token_received FROM token_rows
)
SELECT address, count(sent) AS n_sent, count(received) AS n_received, coalesce(sum(sent), 0) AS eth_sent,
       coalesce(sum(received), 0) AS eth_received, coalesce(sum(gas_fee), 0) AS fees_paid,
       count(token_sent) AS n_token_sent, count(token_received) AS n_token_received,
       min(seen) AS first_seen, max(seen) AS last_seen
FROM sides
WHERE address IS NOT NULL
GROUP BY address
