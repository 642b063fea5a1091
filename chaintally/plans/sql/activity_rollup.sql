-- Totals by local hour, day and month.
WITH coin AS (
    SELECT level, date_trunc(level, timezone('Europe/Madrid', to_timestamp("timestamp"))) AS period_start,
           count(*) AS n_transactions, count(DISTINCT block_number) AS n_blocks,
           count(DISTINCT from_address) AS n_senders, sum(value) AS eth_volume, sum(gas_fee) AS gas_fees
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS level FROM ingest_transactions)
    GROUP BY 1, 2
), token AS (
    SELECT level, date_trunc(level, "timestamp") AS period_start, count(*) AS n, sum(log_value_usdt) AS volume
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS level FROM token_rows)
    GROUP BY 1, 2
)
SELECT coin.*, coalesce(n, 0) AS n_transfers, coalesce(volume, 0) AS usdt_volume
FROM coin LEFT JOIN token USING (level, period_start)
