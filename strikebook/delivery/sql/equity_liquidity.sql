-- Turnover, idle days and the median quoted spread per equity and month.
SELECT
    equity, date_trunc('month', price_date)::DATE AS month_start, count(*) AS day_count,
    count(*) FILTER (trades = 0) AS idle_days,
    coalesce(sum(d.total_volume) FILTER (traded), 0)::BIGINT AS total_volume,
    coalesce(sum(d.turnover) FILTER (traded), 0) AS turnover,
    sum(d.turnover) FILTER (traded) / sum(d.total_volume) FILTER (traded) AS average_price,
    median((ask - bid) / ((ask + bid) / 2)) FILTER (bid > 0 AND ask >= bid) AS median_spread
FROM (SELECT *, total_volume > 0 AND turnover > 0 AS traded FROM $delivered_days) AS d
GROUP BY equity, month_start
