-- Control totals of the enriched table per block.
SELECT block_number, count(*) AS n_rows, count(log_value_usdt) AS n_token_rows,
       coalesce(sum(log_value_usdt), 0) AS usdt_total, sum(tx_gas_used)::BIGINT AS gas_total
FROM enriched_transactions
GROUP BY block_number
