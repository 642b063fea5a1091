-- Every pair and triple of flows that closes a ring within an hour.
WITH legs AS (
    SELECT DISTINCT from_address AS a, to_address AS b, moment FROM single_flows WHERE asset = 'usdt'
), pairs AS (
    SELECT x.a, x.b, y.b AS c, x.moment AS started, y.moment
    FROM legs x JOIN legs y ON y.a = x.b AND y.moment - x.moment BETWEEN 1 AND 3600
), trips AS (
    SELECT a, b, b AS c, 2 AS n_legs, started, moment FROM pairs WHERE pairs.c = a
    UNION ALL
    SELECT p.a, p.b, p.c, 3, started, z.moment
    FROM pairs p JOIN legs z ON z.a = p.c AND z.b = p.a AND z.moment > p.moment AND z.moment - started <= 3600
)
SELECT a AS origin, b AS first_stop, c AS last_stop, n_legs,
       min(started) AS first_start, min(moment - started) AS shortest_seconds
FROM trips
GROUP BY ALL
