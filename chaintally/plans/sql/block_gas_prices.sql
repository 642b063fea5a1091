-- Nearest-rank percentiles of each block's gas prices.
SELECT block_number, n AS n_transactions, gas::BIGINT AS gas_used, prices[1] AS min_price,
       prices[(n + 9) // 10] AS p10_price, prices[(n + 1) // 2] AS median_price, prices[(9 * n + 9) // 10] AS p90_price,
       prices[n] AS max_price, fees / nullif(gas, 0) AS weighted_price
FROM (SELECT block_number, count(*) AS n, sum(gas_used) AS gas, sum(gas_fee) AS fees,
             list(gas_price ORDER BY gas_price) AS prices
      FROM ingest_transactions GROUP BY block_number)
