-- The equities that lack a close on a valuation day, and what drops out with them.
WITH dated AS (
    SELECT equity, list(price_date) AS dates, max(price_date) AS last_date FROM $daily_closes GROUP BY equity
)
SELECT
    equity,
    CASE
        WHEN dates IS NULL THEN 'no_closes' WHEN list_contains(dates, DATE '2019-09-26') THEN 'today_missing'
        WHEN list_contains(dates, DATE '2019-09-27') THEN 'yesterday_missing' ELSE 'both_missing'
    END AS reason,
    last_date,
    (SELECT count(*) FROM instruments WHERE underlying = equity) AS instrument_count,
    (SELECT count(*) FROM deals JOIN instruments AS i USING (instrument_id) WHERE i.underlying = equity) AS deal_count
FROM (SELECT equity FROM closing_prices UNION SELECT underlying FROM instruments) AS equities
LEFT JOIN dated USING (equity)
WHERE equity NOT IN (SELECT equity FROM $market_data)
