-- The deals that the margin call leaves out, and why.
SELECT
    deal_id, buyer_id, seller_id, instrument_id,
    CASE
        WHEN buyer_id IS NULL OR seller_id IS NULL THEN 'missing_party'
        WHEN volume IS NULL OR deals.lot_size IS NULL OR NOT isfinite(deals.lot_size) THEN 'missing_size'
        WHEN i.underlying IS NULL THEN 'unknown_instrument'
        WHEN i.underlying NOT IN (SELECT equity FROM $market_data) THEN 'no_market_data'
        WHEN i.expiry IS NULL OR i.strike IS NULL OR NOT isfinite(i.strike) OR i.strike <= 0 THEN 'bad_terms'
        WHEN i.expiry < DATE '2019-09-27' THEN 'expired'
        ELSE 'no_value'
    END AS reason
FROM deals LEFT JOIN instruments AS i USING (instrument_id)
WHERE deal_id NOT IN (SELECT deal_id FROM $deal_position_changes)
