-- The watchlist's distinct entries, normalised.
SELECT DISTINCT lower(trim(address, ' ')) AS address FROM watchlist WHERE address IS NOT NULL
