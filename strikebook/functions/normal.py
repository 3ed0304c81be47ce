"""Standard normal PDF and CDF as Spark expressions, since Spark has no built-in error function (erf)."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Hart's rational approximation of the normal tail, highest power first (G. West, "Better approximations
# to cumulative normal functions", 2005). The absolute error is about 1e-16.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# Beyond this many standard deviations, the tail probability underflows a double.
TAIL_CUTOFF = 39.0


def _polynomial_sql(coefficients: tuple[float, ...], x: str) -> str:
    return reduce(
        lambda acc, coefficient: f"({acc} * {x} + {coefficient})",
        (f"{c!r}D" for c in coefficients),
    )


def normal_pdf_sql(x: str) -> str:
    """Return SQL for the standard normal PDF at `x`."""
    return f"(exp(-0.5D * {x} * {x}) / {math.sqrt(2 * math.pi)!r}D)"


def normal_cdf_sql(x: str) -> str:
    """Return SQL for the standard normal CDF. `x` is repeated many times, so it should be a column name."""
    abs_x = f"abs({x})"
    ratio = f"{_polynomial_sql(TAIL_NUMERATOR, abs_x)} / {_polynomial_sql(TAIL_DENOMINATOR, abs_x)}"
    tail = f"IF({abs_x} > {TAIL_CUTOFF}D, 0D, exp(-0.5D * {x} * {x}) * {ratio})"
    return f"IF(isnan({x}), {x}, abs(double({x} > 0) - {tail}))"


def normal_cdf(x: str) -> Column:
    """Return the standard normal CDF of the named column."""
    return expr(normal_cdf_sql(x))
