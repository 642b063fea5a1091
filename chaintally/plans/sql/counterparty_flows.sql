-- Flows per asset and ordered pair.
SELECT asset, from_address, to_address, count(*) AS n_flows, sum(amount) AS total_amount,
       min(moment) AS first_time, max(moment) AS last_time
FROM single_flows
GROUP BY ALL
