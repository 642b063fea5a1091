-- Token totals per address.
SELECT address, count(came) AS n_in, count(went) AS n_out, coalesce(sum(came), 0) AS received,
       coalesce(sum(went), 0) AS sent, received - sent AS net_flow
FROM (SELECT to_address AS address, value_usdt AS came FROM ingest_token_transfers
      UNION ALL BY NAME SELECT from_address AS address, value_usdt AS went FROM ingest_token_transfers)
GROUP BY address
