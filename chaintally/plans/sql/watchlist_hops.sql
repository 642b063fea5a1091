-- Breadth-first search from the listed addresses.
WITH RECURSIVE reached(address, hops, nearest_source) USING KEY (address) AS (
    SELECT address, 0, address FROM listed_addresses
    WHERE address IN (SELECT unnest([from_address, to_address]) FROM counterparty_flows)
    UNION ALL
    SELECT to_address, min(hops) + 1, min(nearest_source)
    FROM reached JOIN counterparty_flows ON from_address = address
    WHERE to_address NOT IN (SELECT address FROM recurring.reached)
    GROUP BY to_address
)
SELECT * FROM reached
