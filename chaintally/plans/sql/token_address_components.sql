-- The smallest address spreads along token links until nothing changes.
WITH RECURSIVE links AS (
    SELECT unnest([from_address, to_address]) AS a, unnest([to_address, from_address]) AS b
    FROM counterparty_flows WHERE asset = 'usdt'
), labelled(address, component) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.component)
    FROM labelled changed JOIN links ON a = changed.address JOIN recurring.labelled known ON known.address = b
    WHERE changed.component < known.component
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labelled
