-- The Parkinson and Garman-Klass volatilities over each equity's newest 100 days.
WITH newest AS (
    SELECT * FROM $delivered_days WHERE price_date <= DATE '2019-09-27'
    QUALIFY row_number() OVER (PARTITION BY equity ORDER BY price_date DESC) <= 100
), usable AS (
    SELECT equity, ln(high_price / low_price) AS h, ln(close_price / open_price) AS c
    FROM newest
    WHERE open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
        AND least(open_price, close_price) >= low_price AND greatest(open_price, close_price) <= high_price
)
SELECT
    equity, count(*) AS usable_days, sqrt(252 * avg(h * h) / (4 * ln(2))) AS parkinson,
    sqrt(252 * avg(0.5 * h * h - (2 * ln(2) - 1) * c * c)) AS garman_klass
FROM usable
GROUP BY equity
