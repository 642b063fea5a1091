-- Transactions above twice their block's median price.
SELECT block_number, transaction_hash, from_address, gas_price, median_price,
       (gas_price - median_price) * t.gas_used AS excess_fee
FROM ingest_transactions t JOIN block_gas_prices USING (block_number)
WHERE gas_price > 2 * median_price
