-- Daily token flows and running position per address.
SELECT address, "timestamp"::DATE AS day, sum(came) AS received, sum(went) AS sent,
       sum(sum(came) - sum(went)) OVER (PARTITION BY address ORDER BY day) AS net_position
FROM (SELECT log_to_address AS address, "timestamp", log_value_usdt AS came, 0 AS went FROM token_rows
      UNION ALL SELECT log_from_address, "timestamp", 0, log_value_usdt FROM token_rows)
GROUP BY address, day
