-- Each counterpart's premiums, payoffs, open value and profit on every weekday from 2019-08-19.
WITH history AS MATERIALIZED (
    SELECT equity, price_date, price AS spot, annual_volatility AS sigma, observations
    FROM $daily_closes AS closes JOIN $rolling_volatility AS rolling USING (equity, price_date)
), days AS (
    SELECT range::DATE AS ledger_date FROM range(DATE '2019-08-19', DATE '2019-09-28', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5
), dated AS (
    SELECT *, least(ledger_date, expiry) AS priced_on, greatest(expiry - ledger_date, 0) / 365 AS t
    FROM instruments, days
    WHERE isfinite(strike) AND strike > 0 AND isfinite(lot_size) AND lot_size > 0
), valued AS (
    SELECT *, $option_value AS worth FROM dated ASOF JOIN history ON underlying = equity AND priced_on >= price_date
    WHERE sigma IS NOT NULL AND expiry IS NOT NULL
), accounts AS (
    SELECT
        ledger_date, cpty_id, sum(-contracts * valued.lot_size * premium) AS premium_cash,
        sum(if(valued.expiry <= ledger_date, contracts * valued.lot_size * worth, 0)) AS payoff_cash,
        sum(if(valued.expiry > ledger_date, contracts * valued.lot_size * worth, 0)) AS open_value,
        premium_cash + payoff_cash + open_value AS total_profit
    FROM $contract_legs AS legs
    JOIN valued USING (instrument_id)
    JOIN history AS third ON third.equity = valued.underlying AND third.observations = 3
    WHERE isfinite(premium) AND trade_date BETWEEN third.price_date AND valued.expiry AND trade_date <= ledger_date
    GROUP BY ledger_date, cpty_id
)
SELECT *, total_profit - lag(total_profit, 1, 0) OVER (PARTITION BY cpty_id ORDER BY ledger_date) AS day_profit
FROM accounts
