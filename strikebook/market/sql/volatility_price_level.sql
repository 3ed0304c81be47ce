-- The deviation of every equity's newest 100 closes.
SELECT equity, count(*) AS observations, stddev_pop(price) AS volatility FROM $daily_closes WHERE in_window
GROUP BY equity
