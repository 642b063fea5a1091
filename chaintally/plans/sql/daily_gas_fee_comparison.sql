-- Fee statistics of both cohorts on each day.
SELECT day, cohort, count(tx_gas_fee_eth) AS n_rows,
       min(tx_gas_fee_eth) AS min_gas_fee, max(tx_gas_fee_eth) AS max_gas_fee,
       avg(tx_gas_fee_eth) AS avg_gas_fee, stddev_samp(tx_gas_fee_eth) AS stddev_gas_fee
FROM (SELECT DISTINCT "timestamp"::DATE AS day, unnest(['general_transactions', 'tether_transactions']) AS cohort,
             unnest([false, true]) AS has_transfer
      FROM enriched_transactions)
LEFT JOIN enriched_transactions ON day = "timestamp"::DATE AND has_transfer = (log_value_usdt IS NOT NULL)
GROUP BY day, cohort
