-- Each transaction with the totals of its transfers.
SELECT block_number, transaction_hash, from_address, to_address, value, gas_fee,
       coalesce(n, 0) AS n_transfers, coalesce(receivers, 0) AS n_token_receivers,
       coalesce(total, 0) AS usdt_total, largest AS usdt_largest
FROM ingest_transactions
LEFT JOIN (SELECT transaction_hash, block_number, "timestamp", count(*) AS n, count(DISTINCT to_address) AS receivers,
                  sum(value_usdt) AS total, max(value_usdt) AS largest
           FROM ingest_token_transfers GROUP BY ALL) USING (transaction_hash, block_number, "timestamp")
