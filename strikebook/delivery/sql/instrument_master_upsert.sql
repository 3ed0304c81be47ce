-- The stored instruments after the day's series have been merged in.
WITH source AS (
    SELECT *, round(strike, 6) AS rounded FROM $build_instruments
    WHERE expiry IS NOT NULL AND strike IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product, call_put, expiry, rounded ORDER BY instrument_id DESC) = 1
), target AS (
    SELECT *, round(strike, 6) AS rounded FROM instruments
)
SELECT
    t.instrument_id, product, coalesce(s.underlying, t.underlying) AS underlying, call_put, expiry, t.strike,
    t.exchange_code, t.currency, if(s.instrument_id IS NULL, t.lot_size, s.lot_size) AS lot_size,
    CASE
        WHEN s.instrument_id IS NULL THEN 'absent'
        WHEN s.underlying = t.underlying AND s.lot_size IS NOT DISTINCT FROM t.lot_size THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM target AS t LEFT JOIN source AS s USING (product, call_put, expiry, rounded)
UNION ALL
SELECT
    (SELECT coalesce(max(instrument_id), -1) FROM instruments) + row_number() OVER (ORDER BY instrument_id),
    product, underlying, call_put, expiry, strike, exchange_code, currency, lot_size, 'inserted'
FROM source ANTI JOIN target USING (product, call_put, expiry, rounded)
