-- Every current transfer log, decoded, with the reason why it is invalid, if it is.
WITH amounts AS (
    SELECT text, amount::HUGEINT AS amount
    FROM (SELECT text, lpad(ltrim(text[3:], '0'), 32, '0') AS digits,
                 (('0x' || digits[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digits[17:])::UBIGINT AS amount
          FROM (SELECT DISTINCT payload AS text FROM transfer_events)
          WHERE regexp_full_match(lower(text), '0x0*[0-9a-f]{0,32}'))
    WHERE length(amount::VARCHAR) <= 38
)
SELECT l.*, amount AS units, '0x' || right(topics[2], 40) AS from_address, '0x' || right(topics[3], 40) AS to_address,
       CASE WHEN NOT has_block THEN 'no_block'
            WHEN epoch IS NULL THEN 'bad_block_time'
            WHEN NOT coalesce(regexp_full_match(lower(tx_hash), '0x[0-9a-f]{64}'), false)
              OR NOT coalesce(regexp_full_match(lower(topics[2]), '0x[0-9a-f]{64}'), false)
              OR NOT coalesce(regexp_full_match(lower(topics[3]), '0x[0-9a-f]{64}'), false)
              OR amount IS NULL THEN 'bad_field' END AS reason
FROM transfer_events l
LEFT JOIN amounts ON text = payload
