-- The smallest sender spreads among senders with a common deposit address until nothing changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT one.from_address AS a, other.from_address AS b
    FROM exchange_deposits one JOIN exchange_deposits other USING (to_address)
), labelled(address, owner) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.owner)
    FROM labelled changed JOIN links ON a = changed.address JOIN recurring.labelled known ON known.address = b
    WHERE changed.owner < known.owner
    GROUP BY b
)
SELECT DISTINCT address, count(*) OVER (PARTITION BY address) AS n_deposits, owner,
       count(DISTINCT address) OVER (PARTITION BY owner) AS owner_size,
       count(DISTINCT to_address) OVER (PARTITION BY owner) AS n_deposit_addresses
FROM labelled JOIN exchange_deposits ON address = from_address
