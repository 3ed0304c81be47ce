-- The latest terms of every series once all files have arrived.
SELECT
    isin, min(file_date) OVER (PARTITION BY isin) AS first_seen, file_date AS last_seen, product, call_put, expiry,
    current_strike / pow(10, strike_decimals) AS strike, shares_per_contract AS lot_size, status
FROM $series_sightings
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY file_date DESC, line_id DESC) = 1
