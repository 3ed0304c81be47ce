-- Each counterpart's worst loss on the grid of price and volatility shocks.
SELECT cpty_id, count(*) AS underlying_count, sum(worst) AS initial_margin, max(joint) AS joint_loss
FROM (
    SELECT cpty_id, max(loss) AS worst, max(joint) AS joint
    FROM (SELECT *, sum(loss) OVER (PARTITION BY cpty_id, spot_shock, sigma_shock) AS joint FROM $stress_losses)
    GROUP BY cpty_id, underlying
)
GROUP BY cpty_id
