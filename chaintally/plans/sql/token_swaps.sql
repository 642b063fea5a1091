-- The transactions whose sender has one negative and one positive net, in integers of any length.
WITH nets AS (
    SELECT block_number, transaction_hash, trader, contract_address, sum(change::BIGNUM)::VARCHAR AS net
    FROM (SELECT *, to_address AS trader, raw_amount::VARCHAR AS change FROM all_token_transfers
          UNION ALL SELECT *, from_address, (-raw_amount)::VARCHAR FROM all_token_transfers)
    GROUP BY ALL
    HAVING ltrim(net, '-') <> '0'
), swaps AS (
    SELECT block_number, transaction_hash, trader AS from_address,
           min(contract_address) FILTER (net LIKE '-%') AS sold_contract,
           try_cast(min(net[2:]) FILTER (net LIKE '-%') AS DECIMAL(38, 0)) AS sold_raw,
           min(contract_address) FILTER (net NOT LIKE '-%') AS bought_contract,
           try_cast(min(net) FILTER (net NOT LIKE '-%') AS DECIMAL(38, 0)) AS bought_raw
    FROM nets
    GROUP BY ALL
    HAVING count(*) = 2 AND count(*) FILTER (net LIKE '-%') = 1
), counts AS (
    SELECT block_number, transaction_hash, count(*) AS n_transfers FROM all_token_transfers GROUP BY ALL
)
SELECT block_number, transaction_hash, from_address AS trader, to_address,
       sold_contract, sold_raw, bought_contract, bought_raw, n_transfers, gas_fee
FROM ingest_transactions
JOIN swaps USING (block_number, transaction_hash, from_address)
JOIN counts USING (block_number, transaction_hash)
