-- An expression: the Black-Scholes value at a rate of 1%, from spot, strike, sigma, t and call_put.
CASE
    WHEN sigma * t = 0 THEN greatest(0, if(call_put = 'P', -1, 1) * (spot - strike * exp(-0.01 * t)))
    ELSE if(call_put = 'P', -1, 1) * list_dot_product(
        [spot, -strike * exp(-0.01 * t)],
        list_transform(
            [
                if(call_put = 'P', -1, 1) * (ln(spot / strike) + (0.01 + sigma * sigma / 2) * t) / (sigma * sqrt(t)),
                if(call_put = 'P', -1, 1) * (ln(spot / strike) + (0.01 - sigma * sigma / 2) * t) / (sigma * sqrt(t))
            ],
            lambda z: $normal_probability))
END
