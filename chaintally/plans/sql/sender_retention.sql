-- Each cohort of new senders against each later day on which its role is active.
WITH activity AS (
    SELECT DISTINCT *
    FROM (SELECT 'tx_from' AS role, from_address AS sender,
                 timezone('Europe/Madrid', to_timestamp("timestamp"))::DATE AS day
          FROM ingest_transactions
          UNION ALL SELECT 'log_from', log_from_address, "timestamp"::DATE FROM token_rows)
    WHERE sender <> '0x' || repeat('0', 40)
), members AS (
    SELECT role, sender, min(day) AS cohort_day FROM activity GROUP BY ALL
)
SELECT m.role, cohort_day, d.day, (d.day - cohort_day)::INT AS days_since, count(*) AS cohort_size,
       count(a.sender) AS n_active, n_active / cohort_size AS retention
FROM members m
JOIN (SELECT DISTINCT role, day FROM activity) d ON d.role = m.role AND d.day >= cohort_day
LEFT JOIN activity a ON a.role = m.role AND a.sender = m.sender AND a.day = d.day
GROUP BY m.role, cohort_day, d.day
