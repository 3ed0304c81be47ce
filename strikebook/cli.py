"""Command-line interface: `python -m strikebook <query> --input <folder> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from strikebook.run import UsageError
from strikebook.session import build_session
from strikebook.settings import (
    Delivery,
    Sampling,
    Settings,
    Simulation,
    Valuation,
    weekday_before,
)
from strikebook.sources.tables import write_table

QUERY_PACKAGES = (
    "plans",
    "delivery",
    "market",
    "pricing",
    "margin",
    "book",
    "risk",
    "network",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"strikebook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def _build_parser() -> argparse.ArgumentParser:
    queries = discover_queries()
    parser = argparse.ArgumentParser(
        prog="strikebook",
        description="Margin, risk and data quality jobs for listed equity options.",
        epilog="queries:\n"
        + "\n".join(f"  {name:<29}{query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries,
        metavar="query",
        help="what to run; see the list below",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't set one"
    )

    io_group = parser.add_argument_group("input and output")
    io_group.add_argument("--input", required=True, help="the folder of input tables")
    io_group.add_argument(
        "--files",
        action="store_true",
        help="the input is raw and hand-over files, not Parquet",
    )
    io_group.add_argument(
        "--output",
        help="the folder under which jobs write; needed by every query that does",
    )
    io_group.add_argument(
        "--converted-prices",
        metavar="FOLDER",
        help="take prices from convert_price_files' output",
    )
    io_group.add_argument(
        "--save",
        action="store_true",
        help="also write the result to results/<query>.parquet there",
    )
    io_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    io_group.add_argument(
        "--recompute",
        action="store_true",
        help="redo the work that an earlier run has finished",
    )
    io_group.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, such as '1 minute'"
    )

    date_group = parser.add_argument_group("dates, written yyyy-mm-dd")
    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    date_group.add_argument(
        "--today",
        **date_kwargs,
        default=Valuation.today,
        help="the valuation day (default: %(default)s)",
    )
    date_group.add_argument(
        "--yesterday",
        **date_kwargs,
        help="the day to compare with (default: the weekday before)",
    )
    date_group.add_argument(
        "--history-start",
        **date_kwargs,
        default=Delivery.history_start,
        help="where the price files begin",
    )
    date_group.add_argument(
        "--first-day", **date_kwargs, help="where a backfill, backtest or ledger begins"
    )
    date_group.add_argument(
        "--training-end", **date_kwargs, help="the last day that a model may learn from"
    )

    param_group = parser.add_argument_group("valuation, market and sampling")
    param_group.add_argument(
        "--observations",
        type=int,
        default=Valuation.observations,
        help="closes per volatility",
    )
    param_group.add_argument(
        "--rate",
        type=float,
        default=Valuation.rate,
        help="the continuous annual interest rate",
    )
    param_group.add_argument(
        "--exchange",
        default=Delivery.exchange,
        help="the exchange whose series to keep",
    )
    param_group.add_argument(
        "--currency",
        default=Delivery.currency,
        help="the currency whose series to keep",
    )
    param_group.add_argument(
        "--equities",
        nargs="+",
        metavar="NAME",
        help="load only these, and stop if one has no file",
    )
    param_group.add_argument(
        "--deals", type=int, default=Sampling.deals, help="how many deals to draw"
    )
    param_group.add_argument(
        "--counterparts",
        type=int,
        default=Sampling.counterparts,
        help="how many parties they have",
    )
    param_group.add_argument(
        "--seed",
        type=int,
        default=Sampling.seed,
        help="the same seed draws the same deals and prices",
    )
    param_group.add_argument(
        "--draws",
        type=int,
        default=Simulation.draws,
        help="how many future prices to simulate",
    )
    param_group.add_argument(
        "--horizons",
        nargs="+",
        type=int,
        default=Simulation.horizons,
        help="how many days ahead",
    )
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    yesterday = args.yesterday or weekday_before(args.today)
    equities = args.equities and tuple(args.equities)
    return Settings(
        valuation=Valuation(args.today, yesterday, args.observations, args.rate),
        delivery=Delivery(
            args.today,
            args.history_start,
            args.exchange,
            args.currency,
            equities=equities,
        ),
        sampling=Sampling(args.deals, args.counterparts, args.seed),
        simulation=Simulation(tuple(args.horizons), args.draws, args.seed),
        from_files=args.files,
        converted_prices=args.converted_prices,
        output=args.output,
        scratch_output=False,
        resume=not args.recompute,
        first_day=args.first_day,
        training_end=args.training_end,
        every=args.every,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in `argv`, log its metrics and print the first rows of the result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.save and not args.output:
        parser.error("--save needs --output")
    try:
        settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strikebook").setLevel(logging.INFO)
    try:
        result = discover_queries()[args.query](
            build_session(args.master), args.input, settings
        )
    except (UsageError, FileNotFoundError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if not args.files or not (error.getCondition() or "").startswith("UNRESOLVED_"):
            raise
        details = error.getMessageParameters()
        column = details.get("objectName") or details.get("colName")
        parser.error(
            f"{args.query} needs the column {column}, which hand-over files lack; run it on tables"
        )
    if args.save:
        result = write_table(result, f"{args.output}/results", args.query)
    if args.show:
        result.show(args.show)
