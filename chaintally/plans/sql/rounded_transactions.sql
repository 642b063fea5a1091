-- Each transaction once, with local time and amounts rounded half-up on their shortest decimal form.
SELECT block_number, t."timestamp" AS unix_timestamp,
       timezone('Europe/Madrid', to_timestamp(t."timestamp")) AS "timestamp",
       transaction_hash, from_address AS tx_from_address, to_address AS tx_to_address,
       coalesce(round(try_cast(value::VARCHAR AS DECIMAL(38, 24)), 2)::VARCHAR::DOUBLE, value) AS tx_value_eth,
       coalesce(round(try_cast(gas_price::VARCHAR AS DECIMAL(38, 24)), 12)::VARCHAR::DOUBLE, gas_price)
           AS tx_gas_price_eth,
       gas_used AS tx_gas_used,
       coalesce(round(try_cast(gas_fee::VARCHAR AS DECIMAL(38, 32)), 12)::VARCHAR::DOUBLE, gas_fee) AS tx_gas_fee_eth
FROM ingest_transactions t
