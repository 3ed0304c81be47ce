"""Black-Scholes pricing of European options without dividends, as native Spark SQL expressions."""

from dataclasses import dataclass

from strikebook.functions.normal import normal_cdf_sql, normal_pdf_sql


@dataclass(frozen=True)
class Option:
    """Black-Scholes inputs, each given as a column name, a number or a SQL expression.

    Calls and puts share one formula, `side * (spot * N(z1) - discounted strike * N(z2))`, where `side`
    is -1 for the flag 'P' and +1 otherwise, and z1 and z2 are the standard d1 and d2 multiplied by `side`.
    """

    spot: str
    volatility: str
    years: str
    rate: float | str
    strike: str = "strike"
    call_put: str = "call_put"

    @property
    def side(self) -> str:
        return f"IF({self.call_put} = 'P', -1D, 1D)"

    @property
    def discounted_strike(self) -> str:
        return f"({self.strike} * exp(-double({self.rate}) * {self.years}))"

    @property
    def deviation(self) -> str:
        """SQL for the standard deviation of the log price at expiry."""
        return f"({self.volatility} * sqrt({self.years}))"

    def scores(self) -> tuple[str, str]:
        """Return SQL for z1 and z2, which are NaN if an input is null, no time remains or volatility is zero.

        Both are non-nullable, which avoids a null check on every term of the normal CDF. With those checks,
        the generated code for two option values is too large to JIT-compile and runs many times slower.
        """
        log_moneyness = f"ln(try_divide({self.spot}, {self.strike})) + double({self.rate}) * {self.years}"
        midpoint = f"try_divide({log_moneyness}, {self.deviation})"
        return (
            f"coalesce({self.side} * ({midpoint} + 0.5D * {self.deviation}), double('NaN'))",
            f"coalesce({self.side} * ({midpoint} - 0.5D * {self.deviation}), double('NaN'))",
        )

    def value(self, z1: str, z2: str, nan_at_the_money: bool) -> str:
        """Return SQL for the option value per share, given the columns computed from `scores`.

        The value is null unless the strike is finite and positive, and NaN after expiry. With zero volatility or
        time to expiry, it is the intrinsic value against the discounted strike. Exactly at the money, the formula
        then reduces to 0/0, which yields NaN if `nan_at_the_money` is set and zero otherwise.
        """
        moneyness = f"({self.spot} - {self.discounted_strike})"
        atm_value = "double('NaN')" if nan_at_the_money else "0D"
        return f"""CASE
            WHEN ({self.strike} > 0 AND {self.strike} < double('Infinity')) IS NOT TRUE THEN NULL
            WHEN {self.years} < 0 THEN double('NaN')
            WHEN {self.deviation} = 0 THEN
                CASE WHEN {moneyness} = 0 THEN {atm_value} WHEN {self.side} * {moneyness} < 0 THEN 0D ELSE abs({moneyness}) END
            WHEN {self.deviation} IS NOT NULL THEN
                {self.side} * ({self.spot} * {normal_cdf_sql(z1)} - {self.discounted_strike} * {normal_cdf_sql(z2)})
        END"""

    def greeks(self, z1: str, z2: str) -> dict[str, str]:
        """Return SQL for the analytic Greeks, valid for positive time to expiry and volatility."""
        density = normal_pdf_sql(z1)
        exercise_probability = normal_cdf_sql(z2)
        strike_leg = f"{self.side} * {self.discounted_strike} * {exercise_probability}"
        time_decay = (
            f"{self.spot} * {density} * {self.volatility} / (2 * sqrt({self.years}))"
        )
        return {
            "delta": f"{self.side} * {normal_cdf_sql(z1)}",
            "gamma": f"try_divide({density}, {self.spot} * {self.deviation})",
            "vega": f"{self.spot} * {density} * sqrt({self.years})",
            "theta": f"-({time_decay}) - double({self.rate}) * {strike_leg}",
            "rho": f"{self.years} * {strike_leg}",
            "exercise_probability": exercise_probability,
        }
