-- Whole seconds from a block's time to each fetch that belongs to it, per day and raw table.
WITH fetches AS (
    SELECT 'chain_blocks' AS raw_table, block_number, fetched_at FROM (SELECT DISTINCT * FROM chain_blocks)
    UNION ALL SELECT 'tx_receipts', block_number, fetched_at FROM (SELECT DISTINCT * FROM tx_receipts)
    UNION ALL SELECT 'event_logs', block_number, fetched_at FROM (SELECT DISTINCT * FROM event_logs)
)
SELECT day, raw_table, count(*) AS n_fetches, count(*) FILTER (delay > 600) AS n_late,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT timezone('Europe/Madrid', to_timestamp(epoch))::DATE AS day, raw_table,
             epoch_us(f.fetched_at) // 1000000 - epoch AS delay
      FROM fetches f JOIN newest_blocks USING (block_number)
      WHERE epoch IS NOT NULL)
GROUP BY ALL
