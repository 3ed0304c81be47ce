-- The instruments that the corrected method values, with their market data.
SELECT
    instruments.*, price_today, price_yesterday, annual_volatility AS sigma,
    (expiry - DATE '2019-09-27') / 365 AS years_today, (expiry - DATE '2019-09-26') / 365 AS years_yesterday
FROM instruments
JOIN $market_data AS market ON market.equity = underlying
JOIN $log_return_volatility AS annual ON annual.equity = underlying
WHERE isfinite(strike) AND strike > 0 AND expiry >= DATE '2019-09-27' AND annual_volatility IS NOT NULL
