-- The flows that their receiver forwarded to an exchange wallet within a day, at 95% or more.
WITH wallets AS (
    SELECT lower(trim(address, ' ')) AS address FROM exchange_wallets WHERE address IS NOT NULL
)
SELECT from_address, to_address
FROM single_flows paid
WHERE from_address NOT IN (SELECT address FROM wallets) AND to_address NOT IN (SELECT address FROM wallets)
  AND EXISTS (SELECT 1 FROM single_flows onward
              WHERE onward.asset = paid.asset AND onward.from_address = paid.to_address
                AND onward.to_address IN (SELECT address FROM wallets)
                AND onward.moment - paid.moment BETWEEN 1 AND 86400
                AND onward.amount BETWEEN 0.95::DOUBLE * paid.amount AND paid.amount)
