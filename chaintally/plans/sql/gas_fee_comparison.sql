-- Fee statistics of both cohorts.
SELECT cohort AS "table",
       min(tx_gas_fee_eth) AS min_gas_fee, max(tx_gas_fee_eth) AS max_gas_fee,
       avg(tx_gas_fee_eth) AS avg_gas_fee, stddev_samp(tx_gas_fee_eth) AS stddev_gas_fee
FROM (VALUES ('general_transactions', false), ('tether_transactions', true)) cohorts(cohort, has_transfer)
LEFT JOIN enriched_transactions ON has_transfer = (log_value_usdt IS NOT NULL)
GROUP BY cohort
ORDER BY cohort
