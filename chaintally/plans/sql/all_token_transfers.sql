-- The valid transfers of all known tokens. The digits are cut after the cents and rounded half-even.
WITH cut AS (
    SELECT *, CASE WHEN token_decimals BETWEEN 0 AND 38 THEN lpad(units::VARCHAR, 38, '0') || '00' END AS digits,
           try_cast(digits[:40 - token_decimals] AS HUGEINT) AS whole, rtrim(digits[41 - token_decimals:], '0') AS rest
    FROM checked_logs JOIN token_contracts USING (contract_address)
    WHERE reason IS NULL
), rounded AS (
    SELECT *, '00' || (whole + (rest > '5' OR (rest = '5' AND whole % 2 = 1))::INT) AS cents FROM cut
)
SELECT contract_address, symbol, block_number, log_index, epoch AS "timestamp", from_address, to_address,
       tx_hash[3:] AS transaction_hash, units::DECIMAL(38, 0) AS raw_amount,
       try_cast(cents[:-3] || '.' || right(cents, 2) AS DECIMAL(38, 2)) AS amount
FROM rounded
