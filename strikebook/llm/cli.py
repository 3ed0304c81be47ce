"""Command-line interface: `python -m strikebook.llm <query> --input <folder> [--output <folder>]`."""

import argparse
from collections.abc import Sequence

from strikebook.llm import queries
from strikebook.session import build_session

QUERIES = (
    queries.source_mix,
    queries.nearest_vectors,
    queries.document_languages,
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.license_scan,
    queries.balanced_shards,
    queries.simhash_groups,
    queries.page_texts,
    queries.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, then write the result as Parquet or print its first rows."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="strikebook.llm",
        description="Prepare a text corpus for training a language model.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name:<20}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="what to run; see the list below",
    )
    parser.add_argument("--input", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: print its first rows)",
    )
    args = parser.parse_args(argv)

    result_df = queries_by_name[args.query](build_session(), args.input)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
