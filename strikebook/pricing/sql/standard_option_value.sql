-- An expression: the option value with the nulls and NaNs of the standard method.
CASE
    WHEN t IS NULL OR strike IS NULL OR NOT isfinite(strike) OR strike <= 0 THEN NULL
    WHEN t < 0 OR sigma * t = 0 AND spot = strike * exp(-0.01 * t) THEN 'NaN'::DOUBLE
    ELSE $option_value
END
