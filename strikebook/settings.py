"""Job parameters: dates, sizes and market conventions."""

from dataclasses import dataclass
from datetime import date, timedelta

TRADING_DAYS_PER_YEAR = 252
CALENDAR_DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Valuation:
    """The two valuation dates to compare, the volatility window length and the flat interest rate."""

    today: date = date(2019, 9, 27)
    yesterday: date = date(2019, 9, 26)
    observations: int = 100
    rate: float = 0.01

    def __post_init__(self) -> None:
        if self.yesterday >= self.today:
            raise ValueError(
                f"yesterday ({self.yesterday}) must come before today ({self.today})"
            )
        if self.observations < 2:
            raise ValueError(
                "the volatility window must hold at least the two valuation days"
            )


@dataclass(frozen=True)
class Delivery:
    """The exchange files to ingest and the filters to apply to their option series."""

    day: date = date(2019, 9, 27)
    history_start: date = date(2019, 3, 26)
    exchange: str = "XHEX"
    currency: str = "EUR"
    product_group: str = "SINGLE STOCK OPTIONS"
    # If set, only these equities are loaded and each must have a price file. Defaults to all available equities.
    equities: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.equities is not None and not self.equities:
            raise ValueError("a list of required equities cannot be empty")

    @property
    def series_file(self) -> str:
        return f"ct{self.day:%Y%m%d}.txt"

    @property
    def price_file_suffix(self) -> str:
        return f"-{self.history_start}-{self.day}.csv"

    @property
    def price_files(self) -> list[str]:
        """The price file names of the required equities."""
        return sorted(
            {equity + self.price_file_suffix for equity in self.equities or ()}
        )


@dataclass(frozen=True)
class Sampling:
    """The size and seed of a randomly generated deal book."""

    deals: int = 1_000_000
    counterparts: int = 1_000
    seed: int = 1

    def __post_init__(self) -> None:
        if self.deals < 0:
            raise ValueError("the number of deals cannot be negative")
        if self.counterparts < 2:
            raise ValueError("a deal needs two different counterparts")


@dataclass(frozen=True)
class Simulation:
    """Share price simulation parameters: horizons in calendar days, number of draws and random seed."""

    horizons: tuple[int, ...] = (7, 30, 90)
    draws: int = 2_000
    seed: int = 1

    def __post_init__(self) -> None:
        if not self.horizons or min(self.horizons) < 0 or self.draws < 1:
            raise ValueError(
                "a simulation needs horizons that aren't negative, and at least one draw"
            )


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all queries. Each query uses only the settings it needs."""

    valuation: Valuation = Valuation()
    delivery: Delivery = Delivery()
    sampling: Sampling = Sampling()
    simulation: Simulation = Simulation()
    # Read the raw exchange files and the handover CSV files instead of Parquet tables.
    from_files: bool = False
    # Read price lines from the table that `convert_price_files` wrote to this directory.
    converted_prices: str | None = None
    # Output directory. If unset, jobs use a new scratch directory, provided `scratch_output` is enabled.
    output: str | None = None
    scratch_output: bool = True
    # Skip work that a previous run already completed in `output`.
    resume: bool = True
    # The start date of a backfill, backtest or ledger, and the inclusive cutoff date for model training data.
    first_day: date | None = None
    training_end: date | None = None
    # Streaming trigger interval, such as "1 minute". If unset, a stream stops after processing all available data.
    every: str | None = None

    @property
    def range_start(self) -> date:
        """The start date of a daily history: `first_day`, or the Monday five weeks before the valuation week."""
        today = self.valuation.today
        return self.first_day or today - timedelta(weeks=5, days=today.weekday())


def weekdays(start_date: date, end_date: date) -> list[date]:
    """Return the weekdays (Monday to Friday) from `start_date` to `end_date`, inclusive."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5]


def weekday_before(day: date) -> date:
    """Return the last weekday before `day`."""
    return weekdays(day - timedelta(3), day - timedelta(1))[-1]


def weekday_after(day: date) -> date:
    """Return the first weekday after `day`."""
    return weekdays(day + timedelta(1), day + timedelta(3))[0]
