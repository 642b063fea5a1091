-- Addresses with fewer than three remaining neighbours are removed until none is left.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([from_address, to_address]) AS a, unnest([to_address, from_address]) AS b
    FROM counterparty_flows
), removed(address, step) USING KEY (address) AS (
    SELECT '', 0
    UNION ALL
    SELECT a, (SELECT max(step) + 1 FROM removed)
    FROM links LEFT JOIN recurring.removed gone ON gone.address = b
    WHERE a NOT IN (SELECT address FROM recurring.removed)
    GROUP BY a
    HAVING count(*) - count(gone.address) < 3
)
SELECT a AS address, count(*) - count(gone.address) AS core_degree, count(*) AS degree
FROM links LEFT JOIN removed gone ON gone.address = b
WHERE a NOT IN (SELECT address FROM removed)
GROUP BY a
