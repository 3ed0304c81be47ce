-- The inputs from which each instrument is valued.
SELECT
    instrument_id, underlying, call_put, strike, price_today, price_yesterday, volatility, 0.01::DOUBLE AS rate,
    (expiry - DATE '2019-09-27') / 365 AS years_today, (expiry - DATE '2019-09-26') / 365 AS years_yesterday
FROM instruments JOIN $market_data AS market ON equity = underlying
