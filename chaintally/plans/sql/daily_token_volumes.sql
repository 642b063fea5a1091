-- Daily totals per known token.
SELECT timezone('Europe/Madrid', to_timestamp("timestamp"))::DATE AS day, contract_address, symbol,
       count(*) AS n_transfers,
       count(*) FILTER (to_address = '0x' || repeat('0', 40) AND from_address <> to_address) AS n_burns,
       count(DISTINCT from_address) AS n_senders, sum(amount::DOUBLE) AS volume
FROM all_token_transfers
GROUP BY ALL
