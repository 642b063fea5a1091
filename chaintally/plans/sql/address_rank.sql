-- Twenty steps of weighted PageRank.
WITH RECURSIVE links AS (
    SELECT from_address, to_address, n_flows / sum(n_flows) OVER (PARTITION BY from_address) AS share
    FROM counterparty_flows
), nodes AS (
    SELECT address, count(*) OVER () AS n, address NOT IN (SELECT from_address FROM links) AS is_sink
    FROM (SELECT DISTINCT unnest([from_address, to_address]) AS address FROM links)
), scores AS (
    SELECT 0 AS step, address, n, is_sink, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, address, n, is_sink,
           0.15 / n + 0.85 * (coalesce(passed, 0) + sum(score * is_sink::INT) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT to_address, sum(score * share) AS passed
               FROM scores JOIN links ON from_address = address GROUP BY to_address) ON to_address = address
    WHERE step < 20
)
SELECT address, score FROM scores WHERE step = 20
