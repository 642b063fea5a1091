-- Direct dealings of unlisted addresses with listed ones.
WITH sides AS (
    SELECT asset, from_address AS address, to_address AS peer, amount, true AS outgoing FROM single_flows
    UNION ALL SELECT asset, to_address, from_address, amount, false FROM single_flows
)
SELECT asset, s.address, count(l.address) AS n_listed_flows, count(DISTINCT l.address) AS n_listed_peers,
       coalesce(sum(amount) FILTER (l.address IS NOT NULL AND outgoing), 0) AS sent_to_listed,
       coalesce(sum(amount) FILTER (l.address IS NOT NULL AND NOT outgoing), 0) AS received_from_listed,
       (sent_to_listed + received_from_listed) / sum(amount) AS listed_share
FROM sides s LEFT JOIN listed_addresses l ON l.address = peer
WHERE s.address NOT IN (SELECT address FROM listed_addresses)
GROUP BY asset, s.address
HAVING n_listed_flows > 0
