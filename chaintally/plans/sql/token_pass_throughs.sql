-- Each outgoing flow against the best of the receipts in the 600 seconds before it.
WITH flows AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM single_flows WHERE asset = 'usdt')
SELECT i.from_address AS source_address, o.from_address AS middle_address, o.to_address AS target_address,
       i.transaction_hash AS in_hash, o.transaction_hash AS out_hash, i.exact AS in_amount, o.exact AS out_amount,
       o.moment - i.moment AS held_seconds
FROM flows o JOIN flows i ON i.to_address = o.from_address AND o.moment - i.moment BETWEEN 1 AND 600
QUALIFY row_number() OVER (PARTITION BY o.id
                           ORDER BY i.moment DESC, i.exact DESC, i.transaction_hash, i.from_address) = 1
    AND o.exact <= i.exact AND o.exact * 20 >= i.exact * 19
