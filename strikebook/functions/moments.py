"""Summary statistics for pooling variances without the catastrophic cancellation of raw sums of squares."""


def moments_sql(expr: str, window: str) -> str:
    """Return SQL for a struct of the count, mean and population variance of `expr` over a window frame.

    The mean of identical values is exact, so a constant price has a pooled variance of exactly zero.
    """
    count, mean, variance, maximum = (
        f"{name}({expr}) OVER ({window})" for name in ("count", "avg", "var_pop", "max")
    )
    return f"struct({count} AS size, IF({variance} = 0, {maximum}, {mean}) AS mean, {variance} AS variance)"


def pooled_sum_of_squares_sql(left: str, right: str) -> str:
    """Return SQL for the combined sum of squared deviations of two `moments_sql` columns. `left` may be null."""
    between_ss = f"pow({left}.mean - {right}.mean, 2) * {left}.size * {right}.size / ({left}.size + {right}.size)"
    return f"({right}.size * {right}.variance + IF({left}.size > 0, {left}.size * {left}.variance + {between_ss}, 0))"
