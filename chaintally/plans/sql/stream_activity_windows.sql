-- Five-minute windows that start every minute.
SELECT window_start, count(*) AS n_blocks, sum(n)::BIGINT AS n_transactions, max(n) AS largest_block
FROM (SELECT (epoch // 60 - unnest(range(5))) * 60 AS window_start, len(txs) AS n
      FROM newest_blocks WHERE epoch IS NOT NULL AND txs IS NOT NULL)
GROUP BY window_start
