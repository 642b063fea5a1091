-- Every holder on every day, ranked from the largest down.
WITH days AS (
    SELECT DISTINCT day FROM token_daily_positions
), holdings AS (
    SELECT d.day, address, arg_max(net_position, p.day) AS holding
    FROM days d JOIN token_daily_positions p ON p.day <= d.day
    WHERE address <> '0x' || repeat('0', 40)
    GROUP BY d.day, address
    HAVING holding > 0
), ranked AS (
    SELECT *, row_number() OVER downwards AS place, sum(holding) OVER downwards AS running,
           count(*) OVER (PARTITION BY day) AS n, sum(holding) OVER (PARTITION BY day) AS total
    FROM holdings
    WINDOW downwards AS (PARTITION BY day ORDER BY holding DESC, address)
)
SELECT day, count(holding) AS n_holders, coalesce(sum(holding), 0)::DECIMAL(38, 2) AS total_held,
       (sum(holding) FILTER (place <= 10))::DOUBLE / sum(holding)::DOUBLE AS top10_share,
       min(place) FILTER (running > total - running) AS n_majority,
       sum(holding::DOUBLE * (n + 1 - 2 * place)) / n_holders / sum(holding)::DOUBLE AS gini
FROM days LEFT JOIN ranked USING (day)
GROUP BY day
