import math
from datetime import date

import numpy as np
import pytest
from strikebook.functions.catalog import register_sql_functions
from strikebook.functions.dates import previous_weekday, utc_date, utc_hour
from strikebook.functions.normal import normal_cdf
from strikebook.settings import (
    Sampling,
    Valuation,
    weekday_after,
    weekday_before,
    weekdays,
)
from tests.frames import (
    TODAY,
    utc_timestamp,
    configured,
    make_df,
    records,
    collect_sorted_rows,
)
from tests.textbook import black_scholes, normal


@pytest.fixture(scope="module")
def evaluate(spark):
    register_sql_functions(spark)
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("normal_cdf(double('Infinity'))", 1.0),
        ("normal_cdf(double('-Infinity'))", 0.0),
        ("normal_cdf(double('NaN'))", math.nan),
        ("normal_cdf(NULL)", None),
        ("black_scholes(42, 40, 0.1, 0.2, 0.5, 'C')", 4.759422392871535),
        ("black_scholes(42, 40, 0.1, 0.2, 0.5, 'P')", 0.808599372900094),
        ("black_scholes(42, 40, 0.1, 0.2, 0.5, 'p')", 4.759422392871535),
        (
            "black_scholes(42, 40, -0.01, 0.2, 0.5, 'C')",
            black_scholes(42, 40, 0.2, 0.5, "C", rate=-0.01),
        ),
        ("black_scholes(110, 100, 0.01, 0.2, 0, 'C')", 10.0),
        ("black_scholes(110, 100, 0.01, 0.2, 0, 'P')", 0.0),
        ("black_scholes(110, 100, 0.01, 0, 1, 'C')", 110 - 100 * math.exp(-0.01)),
        ("black_scholes(100, 100, 0.01, 0.2, 0, 'C')", math.nan),
        ("black_scholes(100, 90, 0.01, 0.2, -0.1, 'C')", math.nan),
        ("black_scholes(NULL, 90, 0.01, 0.2, 1, 'C')", None),
        ("black_scholes(NULL, 90, 0.01, 0.2, 0, 'C')", None),
        ("black_scholes(100, 0, 0.01, 0.2, 1, 'C')", None),
        ("position_change(3, 100, -0.5)", -150.0),
        ("cents(-0.125)", -0.12),
        ("cents(0.125)", 0.13),
        ("cents(1e20)", 1e20),
        ("counterpart_label(7)", "CPTY 0007"),
        ("counterpart_label(123456)", "CPTY 123456"),
    ],
)
def test_sql_functions(evaluate, expression, expected):
    if isinstance(expected, float):
        expected = pytest.approx(expected, rel=1e-13, nan_ok=True)
    assert evaluate(expression) == expected


def test_utc_dates_and_hours_ignore_session_time_zone(spark):
    timestamps = [
        utc_timestamp(TODAY, 23.99),
        utc_timestamp(TODAY),
        utc_timestamp(date(1969, 12, 31), 23.5),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        timestamps_df = make_df(spark, "t timestamp", zip(timestamps))
        rows = records(
            timestamps_df.select(utc_date("t").alias("d"), utc_hour("t").alias("h"))
        )
    assert rows == [
        {"d": t.date(), "h": utc_timestamp(t.date(), t.hour)} for t in timestamps
    ]


def test_weekdays_skip_weekends(spark):
    friday = date(2019, 9, 20)
    monday = date(2019, 9, 23)
    assert weekdays(friday, monday) == [friday, monday]
    assert (weekday_before(monday), weekday_after(friday)) == (friday, monday)
    week = [date(2019, 9, day) for day in range(21, 28)]
    rows = collect_sorted_rows(
        make_df(spark, "day date", zip(week)).select(
            "day", previous_weekday("day").alias("before")
        )
    )
    assert rows == [(day, weekday_before(day)) for day in week]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Valuation(yesterday=TODAY),
        lambda: Valuation(observations=1),
        lambda: Sampling(counterparts=1),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
