-- Gas and fees per receiver, ranked.
SELECT to_address, count(*) AS n_transactions, sum(t.gas_used)::BIGINT AS gas_used,
       sum(gas_price * t.gas_used) AS gas_fees, count(*) FILTER (NOT succeeded) AS n_failed,
       coalesce(sum(gas_price * t.gas_used) FILTER (NOT succeeded), 0) AS failed_fees,
       rank() OVER (ORDER BY sum(t.gas_used) DESC) AS gas_rank
FROM checked_transactions t
WHERE reason IS NULL
GROUP BY to_address
