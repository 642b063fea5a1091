-- Every flow that ends a trail, and the earliest of them per receiver.
WITH RECURSIVE last_flows AS (
    SELECT asset, from_address, to_address, moment FROM single_flows
    WHERE from_address IN (SELECT address FROM listed_addresses)
    UNION
    SELECT f.asset, f.from_address, f.to_address, f.moment
    FROM last_flows t JOIN single_flows f ON f.asset = t.asset AND f.from_address = t.to_address AND f.moment > t.moment
)
SELECT asset, to_address AS address, moment AS first_reached, from_address AS via_address
FROM last_flows
WHERE to_address NOT IN (SELECT address FROM listed_addresses)
QUALIFY row_number() OVER (PARTITION BY asset, to_address ORDER BY moment, from_address) = 1
