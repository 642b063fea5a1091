-- The maintained table ends up equal to a batch ingest.
SELECT * FROM ingest_token_transfers
