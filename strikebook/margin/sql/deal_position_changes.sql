-- Every deal's change in value, seen from its buyer.
SELECT deal_id, buyer_id, seller_id, instrument_id, volume * lot_size * value_change AS position_change
FROM deals JOIN $instrument_values AS valued USING (instrument_id)
WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND isfinite(position_change)
