-- The calls from the rows known at 18:00 UTC, beside those from all rows.
WITH early_prices AS (
    SELECT * FROM closing_prices WHERE epoch_us(loaded_at) <= epoch_us(TIMESTAMP '2019-09-27 18:00:00')
), early_deals AS (
    SELECT * FROM deals WHERE epoch_us(booked_at) <= epoch_us(TIMESTAMP '2019-09-27 18:00:00')
), early AS (
    WITH closing_prices AS (SELECT * FROM early_prices), deals AS (SELECT * FROM early_deals)
    SELECT * FROM $rounded_margin
)
SELECT
    cpty_id, early.margin_call AS first_call, late.margin_call AS final_call,
    coalesce(final_call, 0) - coalesce(first_call, 0) AS adjustment
FROM early FULL JOIN $rounded_margin AS late USING (cpty_id)
