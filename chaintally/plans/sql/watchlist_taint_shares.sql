-- Five passes in which each flow takes the weighted share of all earlier flows into its sender.
WITH pass0 AS MATERIALIZED (
    SELECT row_number() OVER () AS id, asset, from_address, to_address, moment, amount,
           (from_address IN (SELECT address FROM listed_addresses))::DOUBLE AS share
    FROM single_flows
), pass1 AS (
    SELECT f.* REPLACE (greatest(f.share, coalesce(sum(e.amount * e.share) / sum(e.amount), 0)) AS share)
    FROM pass0 f LEFT JOIN pass0 e ON e.asset = f.asset AND e.to_address = f.from_address AND e.moment < f.moment
    GROUP BY f.id, f.asset, f.from_address, f.to_address, f.moment, f.amount, f.share
), pass2 AS (
    SELECT f.* REPLACE (greatest(f.share, coalesce(sum(e.amount * e.share) / sum(e.amount), 0)) AS share)
    FROM pass0 f LEFT JOIN pass1 e ON e.asset = f.asset AND e.to_address = f.from_address AND e.moment < f.moment
    GROUP BY f.id, f.asset, f.from_address, f.to_address, f.moment, f.amount, f.share
), pass3 AS (
    SELECT f.* REPLACE (greatest(f.share, coalesce(sum(e.amount * e.share) / sum(e.amount), 0)) AS share)
    FROM pass0 f LEFT JOIN pass2 e ON e.asset = f.asset AND e.to_address = f.from_address AND e.moment < f.moment
    GROUP BY f.id, f.asset, f.from_address, f.to_address, f.moment, f.amount, f.share
), pass4 AS (
    SELECT f.* REPLACE (greatest(f.share, coalesce(sum(e.amount * e.share) / sum(e.amount), 0)) AS share)
    FROM pass0 f LEFT JOIN pass3 e ON e.asset = f.asset AND e.to_address = f.from_address AND e.moment < f.moment
    GROUP BY f.id, f.asset, f.from_address, f.to_address, f.moment, f.amount, f.share
), pass5 AS (
    SELECT f.* REPLACE (greatest(f.share, coalesce(sum(e.amount * e.share) / sum(e.amount), 0)) AS share)
    FROM pass0 f LEFT JOIN pass4 e ON e.asset = f.asset AND e.to_address = f.from_address AND e.moment < f.moment
    GROUP BY f.id, f.asset, f.from_address, f.to_address, f.moment, f.amount, f.share
)
SELECT asset, to_address AS address, sum(amount) AS received, sum(amount * share) AS tainted,
       tainted / received AS taint_share
FROM pass5
WHERE to_address NOT IN (SELECT address FROM listed_addresses)
GROUP BY asset, to_address
HAVING max(share) > 0
