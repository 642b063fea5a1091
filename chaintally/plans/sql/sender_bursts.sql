-- Sessions of each sender with pauses of at most 60 seconds.
WITH paused AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (PARTITION BY from_address ORDER BY "timestamp") AS pause
    FROM ingest_transactions
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60) OVER (PARTITION BY from_address ORDER BY "timestamp") AS burst FROM paused
)
SELECT from_address, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS n_transactions,
       count(DISTINCT to_address) AS n_receivers, sum(gas_fee) AS gas_fees
FROM numbered
GROUP BY from_address, burst
HAVING count(*) >= 2
