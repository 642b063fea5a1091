-- Daily mints and burns.
SELECT "timestamp"::DATE AS day, count(*) FILTER (effect = 1) AS n_mints, count(*) FILTER (effect = -1) AS n_burns,
       coalesce(sum(log_value_usdt) FILTER (effect = 1), 0) AS minted,
       coalesce(sum(log_value_usdt) FILTER (effect = -1), 0) AS burned,
       sum(minted - burned) OVER (ORDER BY day) AS supply_change_to_date
FROM (SELECT *, (log_from_address = '0x' || repeat('0', 40))::INT - (log_to_address = '0x' || repeat('0', 40))::INT
                    AS effect
      FROM token_rows)
GROUP BY day
