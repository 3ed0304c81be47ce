-- Each line of the deal file with its change in value, or the reason why it has none.
SELECT filed.buyer_id, filed.seller_id, volume, filed.instrument_id, lot_size, position_change, reason
FROM $complete_deals AS filed
LEFT JOIN $deal_position_changes AS valued USING (deal_id)
LEFT JOIN $unvalued_deals AS unvalued USING (deal_id)
