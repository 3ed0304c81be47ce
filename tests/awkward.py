"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, and malformed lines are intentional. The data is skewed: one counterparty and one
instrument each account for a third of the deals. It includes nulls, NaNs, infinities, exact ties, weekend
dates, negative ids, ownership cycles, and names with delimiters, quotes, whitespace and non-ASCII characters.
"""

import math
from datetime import date, timedelta
from random import Random

from strikebook.settings import weekdays
from strikebook.sources.schemas import TERMS, TICKET
from tests.frames import TODAY, YESTERDAY, utc_timestamp

PRICE_HEADER = "Date;Bid;Ask;Opening price;High price;Low price;Closing price;Average price;Total volume;Turnover;Trades;"

_TRADING_DAYS = weekdays(date(2019, 3, 26), TODAY)
_EQUITY_DAYS = {
    "ALFA": _TRADING_DAYS,
    "alfa": _TRADING_DAYS[::2] + _TRADING_DAYS[-2:],
    "ALFA ": _TRADING_DAYS[-70:],
    'Ö;"Q"-1': [day for day in _TRADING_DAYS if day.day != 16],
    "EVERYDAY": [TODAY - timedelta(days_ago) for days_ago in range(130, -4, -1)],
    "FLAT": _TRADING_DAYS,
    "FROZEN": _TRADING_DAYS,
    "NEW": _TRADING_DAYS[-2:],
    "YOUNG": _TRADING_DAYS[-8:],
    "GONE": _TRADING_DAYS[:-12],
    "NOTODAY": _TRADING_DAYS[:-1],
    "NOYESTERDAY": [day for day in _TRADING_DAYS if day != YESTERDAY],
    "ONCE": [TODAY],
}
_EXPIRIES = [
    date(2019, 3, 1),
    date(2019, 9, 14),
    date(2019, 9, 20),
    YESTERDAY,
    TODAY,
    date(2019, 9, 28),
]
_EXPIRIES += [date(2019, 10, 18), date(2019, 12, 20), date(2021, 6, 18)] * 3 + [
    date(2200, 1, 1),
    None,
]
_PARTY_IDS = [*range(40), -3, 12345, 2**40]
_BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
_PAYMENT_TERMS = [
    *_BAD_NUMBERS,
    0.005,
    20.125,
    100.0,
    100.0,
    500.0,
    500.0,
    2500.0,
    1e300,
]
_BAD_FIELDS = [
    "",
    "n/a",
    "1e3",
    "+5",
    "5.",
    ".5",
    "1,5",
    "٣",
    "3000000000",
    "-7",
    "0",
    "1",
    '"4"',
    "20190231",
    "7\t",
]


def make_series_line(
    product="ALFA0",
    call_put="C",
    expiry="20191018",
    strike="250",
    status="A",
    isin="ZZ1",
    lot="100.0",
):
    return f"| {product} {call_put} {expiry}  {strike} 1 0 {status} {isin} XHEX EUR 2 J 2019 {strike} 1 1 {lot} 1.0"


def make_price_line(day, close):
    return (
        f"{day};{close};{close};{close};{close};{close};{close};{close};100;1000.5;3;"
    )


def make_text_lines(files: dict[str, list[str]]) -> list[tuple]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * index, name, line) for index, (name, line) in enumerate(lines)]


def tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    prices_by_equity = {
        equity: _generate_random_walk(rng, equity, days)
        for equity, days in _EQUITY_DAYS.items()
    }
    instruments = _generate_instruments(rng, prices_by_equity)
    deals = _generate_deals(rng, instruments, prices_by_equity)
    products = {
        f"P{index}": equity
        for index, equity in enumerate([*prices_by_equity, "UNPRICED"])
    }
    groups = ["SINGLE STOCK OPTIONS"] * 4 + [
        "single stock options",
        "SINGLE STOCK OPTIONS ",
        None,
    ]
    return {
        "closing_prices": _generate_price_loads(rng, prices_by_equity),
        "instruments": instruments,
        "deals": deals + _generate_reversals(Random(seed), deals),
        "deal_events": _generate_events(rng, deals),
        "counterparts": _generate_counterparts(rng),
        "series_lines": _generate_series_lines(rng, instruments),
        "price_lines": _generate_price_lines(rng, prices_by_equity),
        "product_map": [
            *list(products.items())[:-2],
            ("IDLE", "ALFA"),
            ("BLANK", "EMPTY"),
            ("LOST", "ABSENT"),
        ],
        "vendor_codes": [
            (rng.choice([*products, "p0", None]), None, rng.choice(groups))
            for _ in range(40)
        ],
        "margin_terms": [
            (cpty_id, *rng.choices(_PAYMENT_TERMS, k=2))
            for cpty_id in [*_PARTY_IDS[3:], 777]
        ],
    }


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_random_walk(
    rng: Random, equity: str, days: list[date]
) -> dict[date, float]:
    price, prices = rng.uniform(5, 50), {}
    for day in days:
        if equity != "FLAT" and not (equity == "FROZEN" and day.month in (5, 9)):
            price *= math.exp(rng.gauss(0, 0.02))
        prices[day] = round(
            price * _maybe_edge_case(rng, 0.02 * (equity != "FLAT"), [1.4, 0.6], 1), 1
        )
    return prices


def _generate_price_loads(rng: Random, prices_by_equity: dict) -> list[tuple]:
    loads = [("JUNK", TODAY, price, utc_timestamp(TODAY)) for price in _BAD_NUMBERS] + [
        ("ALFA", None, 9.0, utc_timestamp(TODAY))
    ]
    for equity, prices in prices_by_equity.items():
        for day, price in prices.items():
            loads += [(equity, day, price, utc_timestamp(day, 17))] * _maybe_edge_case(
                rng, 0.1, [2, 3], 1
            )
            if equity != "FLAT" and (rng.random() < 0.05 or day == TODAY):
                conflicting_price = _maybe_edge_case(
                    rng, 0.4, _BAD_NUMBERS, price + rng.choice([-0.5, 0.5])
                )
                loads.append(
                    (
                        equity,
                        day,
                        conflicting_price,
                        utc_timestamp(day, rng.choice([16, 17, 18, 19, 90])),
                    )
                )
    rng.shuffle(loads)
    return loads


def _generate_instruments(rng: Random, prices_by_equity: dict) -> list[dict]:
    rows = []
    for index, equity in enumerate([*prices_by_equity, "UNPRICED", "JUNK"]):
        spot = prices_by_equity.get(equity, {}).get(TODAY, 20.0)
        for expiry in [date(2019, 10, 18), TODAY, *rng.sample(_EXPIRIES, 4)]:
            strike = round(spot * rng.choice([0.5, 0.9, 1, 1, 1.1, 2]), 1)
            for call_put in "CP":
                terms = {
                    "product": f"P{index}",
                    "underlying": equity,
                    "exchange_code": "XHEX",
                    "currency": "EUR",
                }
                edge_case_rate = 0.08 if rows else 0
                terms["call_put"] = _maybe_edge_case(
                    rng, edge_case_rate, ["p", "X", ""], call_put
                )
                terms["strike"] = _maybe_edge_case(
                    rng, edge_case_rate, _BAD_NUMBERS, strike
                )
                terms["lot_size"] = _maybe_edge_case(
                    rng, edge_case_rate, _BAD_NUMBERS, 100.0
                )
                rows.append(
                    {"instrument_id": 3 * len(rows) - 6, "expiry": expiry, **terms}
                )
    return rows


def _generate_deals(
    rng: Random, instruments: list[dict], prices_by_equity: dict
) -> list[dict]:
    deals = []
    while len(deals) < 3000:
        instrument = _maybe_edge_case(
            rng, 1 / 3, instruments[:1], rng.choice(instruments)
        )
        day = TODAY - timedelta(
            _maybe_edge_case(rng, 0.02, [-3, 100, 400], rng.randrange(45))
        )
        traded_at = utc_timestamp(
            day, rng.choice([0, 9.5, 9.5, 23.9999, rng.uniform(0, 24)])
        )
        spot = prices_by_equity.get(instrument["underlying"], {}).get(day, 20.0)
        deal = {
            **instrument,
            "instrument_id": _maybe_edge_case(
                rng, 0.02, [1, 99999], instrument["instrument_id"]
            ),
            "buyer_id": _maybe_edge_case(rng, 0.02, [None], rng.choice(_PARTY_IDS)),
            "seller_id": _maybe_edge_case(
                rng, 0.35, [7] * 16 + [None], rng.choice(_PARTY_IDS)
            ),
            "volume": _maybe_edge_case(rng, 0.06, [None, 0, -5], rng.randint(1, 12)),
            "premium": _maybe_edge_case(
                rng,
                0.08,
                [*_BAD_NUMBERS, 900.0],
                round(spot * rng.uniform(0.01, 0.6), 2),
            ),
            "traded_at": traded_at,
        }
        if rng.random() < 0.1:
            term = rng.choice(list(TERMS))
            edge_cases = {
                "string": ["", " x ", 'a;"b"\\', "two\nlines"],
                "double": _BAD_NUMBERS,
                "date": [TODAY],
            }
            deal[term] = rng.choice([None, *edge_cases[TERMS[term]]])
        for _ in range(_maybe_edge_case(rng, 0.04, [2, 2, 5], 1)):
            delay = timedelta(seconds=rng.choice([0, 0, 1.7, 300, 300_000]))
            deals.append({**deal, "booked_at": traded_at + delay})
    ids = rng.sample(range(-50, 9000), len(deals))
    return [{**deal, "deal_id": deal_id} for deal, deal_id in zip(deals, ids)]


def _generate_reversals(rng: Random, deals: list[dict]) -> list[dict]:
    reversals = []
    for deal_id, deal in enumerate(rng.choices(deals[:100], k=80), 20_000):
        traded_at = deal["traded_at"] + timedelta(
            seconds=rng.choice([-5, 0, 61.5, 3600, 3600.001])
        )
        swapped_parties = {"buyer_id": deal["seller_id"], "seller_id": deal["buyer_id"]}
        amounts = {name: rng.choice(deals)[name] for name in ("volume", "premium")}
        reversals.append(
            {
                **deal,
                **swapped_parties,
                **amounts,
                "deal_id": deal_id,
                "traded_at": traded_at,
            }
        )
    return reversals


def _generate_events(rng: Random, deals: list[dict]) -> list[dict]:
    events = []
    for event_id in rng.sample(range(5000), 700):
        deal = _maybe_edge_case(rng, 0.3, deals[:1], rng.choice(deals[:300]))
        kind = _maybe_edge_case(
            rng, 0.1, [None, "cancel", "QUERY"], rng.choice(["NEW", "AMEND", "CANCEL"])
        )
        event_at = deal["traded_at"] + timedelta(
            seconds=rng.choice([-1, 0, 59.9, 900, 900.001, 86_400])
        )
        source_deal = rng.choice(deals)
        ticket = {
            name: _maybe_edge_case(rng, 0.05, [None], source_deal[name])
            for name in TICKET
            if kind != "CANCEL"
        }
        event = {
            "event_id": event_id,
            "event_kind": kind,
            "event_at": event_at,
            "received_at": event_at,
            **ticket,
        }
        event["deal_id"] = _maybe_edge_case(
            rng, 0.15, list(range(10_000, 10_050)), deal["deal_id"]
        )
        events += [event] * _maybe_edge_case(rng, 0.1, [2, 3], 1)
    rng.shuffle(events)
    return events


def _generate_counterparts(rng: Random) -> list[tuple]:
    long_chain = {cpty_id: cpty_id + 1 for cpty_id in range(100, 170)}
    cycles = {11: 12, 12: 13, 13: 11, 14: 14, 15: 16, 16: 15}
    parents = {
        **long_chain,
        **cycles,
        0: 100,
        170: 12,
        1: 14,
        2: 3,
        3: 4,
        5: 777,
        -3: 16,
        20: 7,
        21: 7,
        22: 21,
    }
    return [
        (
            cpty_id,
            rng.choice([None, "Åbo Fund", "Same Name"]),
            parents.get(cpty_id),
            _maybe_edge_case(rng, 0.4, _BAD_NUMBERS, rng.uniform(0, 300)),
            rng.choice([None, -1, 0, 10, 25, 60]) if cpty_id != 7 else 100,
        )
        for cpty_id in [*_PARTY_IDS[:30], *_PARTY_IDS[35:], *range(100, 171)]
    ]


def _maybe_corrupt_line(rng: Random, line: str, separator: str) -> str:
    fields = line.split(separator)
    if rng.random() < 0.15:
        fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS)
    line = separator.join(fields)
    return _maybe_edge_case(
        rng,
        0.05,
        ["", line[:20], line + separator, line * 30, f" {line}", line.lower()],
        line,
    )


def _generate_series_lines(rng: Random, instruments: list[dict]) -> list[tuple]:
    files = {}
    for name in [
        "ct20190923.txt",
        "ct20190927.txt",
        "ct20190925.txt",
        "ct20190926.txt",
        "ct20190231.txt",
        "notes.txt",
    ]:
        files[name] = [
            "! a comment",
            "!" + make_series_line(),
            make_series_line() + "\r",
            make_series_line(strike="1" + "0" * 400),
        ]
        files[name] += [
            make_series_line("P0").replace("250 1", f"250 {decimals}", 1)
            for decimals in (-400, 400)
        ]
        for index, row in enumerate(instruments):
            strike = f"{row['strike'] * 10:.0f}" if row["strike"] else ""
            line = make_series_line(
                row["product"],
                _maybe_edge_case(rng, 0.03, ["F"], row["call_put"]),
                f"{row['expiry']:%Y%m%d}" if row["expiry"] else "",
                _maybe_edge_case(rng, 0.2, ["1", "1.5", "0", "777"], strike),
                _maybe_edge_case(rng, 0.1, ["S", ""], "A"),
                f"ZZ{index}",
                _maybe_edge_case(rng, 0.2, ["", "102.5"], "100.0"),
            )
            files[name] += [
                _maybe_corrupt_line(rng, line, " ")
                for _ in range(_maybe_edge_case(rng, 0.2, [0, 2], 1))
            ]
    return make_text_lines(files)


def _generate_price_lines(rng: Random, prices_by_equity: dict) -> list[tuple]:
    def make_csv_lines(closes: list[tuple[date, float]]) -> list[str]:
        content = ["sep=;\r", PRICE_HEADER]
        for day, close in closes:
            for _ in range(_maybe_edge_case(rng, 0.05, [2], 1)):
                bid, ask, opening, last = (
                    round(close + rng.gauss(0, 0.1), 2) for _ in range(4)
                )
                line = f"{day};{bid};{ask};{opening};{close + 0.2:.2f};{close - 0.2:.2f};{last};{close};70;812.5;4;\r"
                content.append(
                    _maybe_corrupt_line(
                        rng,
                        _maybe_edge_case(rng, 0.1, [f"{day};;;;;;{close};;;;0;"], line),
                        ";",
                    )
                )
        return content

    files = {
        f"{equity}-2019-03-26-2019-09-27.csv": make_csv_lines(
            list(prices.items())[::-1]
        )
        for equity, prices in prices_by_equity.items()
    }
    files["ALFA-2019-08-01-2019-09-20.csv"] = make_csv_lines(
        list(prices_by_equity["ALFA"].items())[-40:-5]
    )
    files["GONE-2019-01-01-2019-09-30.csv"] = make_csv_lines(
        list(prices_by_equity["ALFA"].items())[-20:]
    )
    files["EMPTY-2019-03-26-2019-09-27.csv"] = make_csv_lines([])
    decimal_comma_lines = [
        make_price_line(TODAY, "1,5"),
        "1,5;-1,5;1,5,5;a1,5;,5; 1,5;1,5\r",
        "1,5;2,5",
    ]
    files["ALFA.csv"] = make_csv_lines([(TODAY, 1.0)]) + decimal_comma_lines
    return make_text_lines(files)
