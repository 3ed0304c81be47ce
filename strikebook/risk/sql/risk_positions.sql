-- The open positions in live options, in shares.
SELECT cpty_id, instrument_id, underlying, price_today, net_volume * lot_size AS shares
FROM $net_positions AS positions JOIN $live_options AS live USING (instrument_id)
WHERE net_volume <> 0 AND isfinite(lot_size) AND lot_size > 0
