-- The deals that are fit for hand-over.
SELECT * FROM deals
WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND volume IS NOT NULL AND expiry IS NOT NULL
    AND product <> '' AND underlying <> '' AND call_put <> '' AND exchange_code <> '' AND currency <> ''
    AND isfinite(strike) AND isfinite(lot_size)
