-- The deals whose copied terms differ from their instrument's.
SELECT
    deal_id, instrument_id,
    concat_ws(
        ',',
        if(d.product IS DISTINCT FROM i.product, 'product', NULL),
        if(d.underlying IS DISTINCT FROM i.underlying, 'underlying', NULL),
        if(d.call_put IS DISTINCT FROM i.call_put, 'call_put', NULL),
        if(d.expiry IS DISTINCT FROM i.expiry, 'expiry', NULL),
        if(d.strike IS DISTINCT FROM i.strike, 'strike', NULL),
        if(d.exchange_code IS DISTINCT FROM i.exchange_code, 'exchange_code', NULL),
        if(d.currency IS DISTINCT FROM i.currency, 'currency', NULL),
        if(d.lot_size IS DISTINCT FROM i.lot_size, 'lot_size', NULL)
    ) AS differing,
    len(string_split(differing, ','))::INTEGER AS difference_count
FROM deals AS d JOIN instruments AS i USING (instrument_id)
WHERE differing <> ''
