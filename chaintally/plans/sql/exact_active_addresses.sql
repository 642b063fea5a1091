-- Exact counts of the addresses active on each day and in the 30 days up to it.
WITH seen AS (
    SELECT timezone('Europe/Madrid', to_timestamp("timestamp"))::DATE AS day,
           unnest([from_address, to_address]) AS address
    FROM ingest_transactions
)
SELECT day, count(*) // 2 AS n_transactions, count(DISTINCT address) AS active_day,
       (SELECT count(DISTINCT e.address) FROM seen e WHERE seen.day - e.day BETWEEN 0 AND 29) AS active_30_days
FROM seen
GROUP BY day
