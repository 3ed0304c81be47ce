-- Each equity's price and volatilities on the weekdays when it also has a close on the weekday before.
WITH closes AS $daily_closes
SELECT equity, price_date AS valuation_date, price_date - if(isodow(price_date) = 1, 3, 1) AS previous_date, price,
    level_volatility, annual_volatility
FROM closes JOIN $rolling_volatility AS rolling USING (equity, price_date)
WHERE isodow(price_date) <= 5
    AND (equity, price_date - if(isodow(price_date) = 1, 3, 1)) IN (SELECT (equity, price_date) FROM closes)
