-- All pairs of senders with eight or more receivers and a Jaccard similarity of at least 0.7.
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY from_address) AS size
    FROM (SELECT DISTINCT from_address, to_address FROM ingest_transactions WHERE to_address IS NOT NULL)
    QUALIFY size >= 8
)
SELECT a.from_address AS address_a, b.from_address AS address_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM calls a JOIN calls b ON a.to_address = b.to_address AND a.from_address < b.from_address
GROUP BY address_a, address_b, a.size, b.size
HAVING n_shared * 10 >= (a.size + b.size - n_shared) * 7
