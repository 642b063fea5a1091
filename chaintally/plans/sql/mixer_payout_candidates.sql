-- Each payout against every deposit of the day before.
WITH payouts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM single_flows WHERE from_address IN (SELECT address FROM listed_addresses)
)
SELECT p.asset, p.from_address AS mixer_address, p.to_address, p.transaction_hash, p.moment AS payout_time, p.amount,
       count(d.from_address) AS n_deposits, count(DISTINCT d.from_address) AS n_depositors,
       CASE WHEN n_depositors = 1 THEN min(d.from_address) END AS sole_depositor
FROM payouts p
LEFT JOIN single_flows d
  ON d.to_address = p.from_address AND d.asset = p.asset AND d.amount = p.amount AND d.exact = p.exact
 AND p.moment - d.moment BETWEEN 1 AND 86400
GROUP BY p.id, 1, 2, 3, 4, 5, 6
