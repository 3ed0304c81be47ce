import logging
import shutil
from pathlib import Path

import pytest

from strikebook.cli import discover_queries, main
from tests.awkward import PRICE_HEADER, make_price_line, make_series_line
from tests.frames import stored

DATE_ARGS = ["--today", "2024-03-04", "--history-start", "2024-02-28"]
SIZE_ARGS = ["--deals", "2000", "--counterparts", "3"]
PRICE_FILE = "ALFA-B-2024-02-28-2024-03-04.csv"


@pytest.fixture
def downloads(tmp_path):
    """Create a directory of synthetic source files for Monday 2024-03-04, plus files from another day."""
    closes = {
        "2024-03-04": 25.0,
        "2024-03-01": 24.6,
        "2024-02-29": 24.8,
        "2024-02-28": 25.3,
    }
    price_lines = [
        "sep=;",
        PRICE_HEADER,
        *(make_price_line(day, close) for day, close in closes.items()),
    ]
    files = {
        "ct20240304.txt": [
            "! made up",
            make_series_line(expiry="20240621"),
            "cut",
            make_series_line("ALFA0", "P", "20240920"),
        ],
        "ct20240301.txt": [make_series_line(strike="999")],
        PRICE_FILE: price_lines,
        "ALFA-B-2024-02-28-2024-03-01.csv": [make_price_line("2024-03-01", 99.0)],
        "vendorcodes.csv": [
            "PRODUCT ID;LEGAL PRODUCT GROUP",
            "ALFA0;SINGLE STOCK OPTIONS",
        ],
        "productmap.csv": ["PRODUCT;FILE_PREFIX", "ALFA0;ALFA-B"],
    }
    downloads_dir = tmp_path / "downloads"
    downloads_dir.mkdir()
    for name, lines in files.items():
        (downloads_dir / name).write_text("\r\n".join(lines) + "\r\n", newline="")
    return str(downloads_dir)


def read_report(output_dir):
    (report_path,) = Path(output_dir, "margin_calls.csv").glob("*.csv")
    return report_path.read_text()


@pytest.mark.usefixtures("spark")
def test_overwriting_price_file_updates_report(downloads, output):
    args = [
        "end_of_day_run",
        "--files",
        "--input",
        downloads,
        "--output",
        output,
        *DATE_ARGS,
        *SIZE_ARGS,
    ]
    main(args)
    original_report = read_report(output)
    price_path = Path(downloads, PRICE_FILE)
    price_path.write_bytes(price_path.read_bytes().replace(b"25.0", b"31.0"))
    main(args)
    assert read_report(output) != original_report


@pytest.mark.usefixtures("spark")
def test_handover_files_with_per_equity_directories_reconcile_with_report(
    downloads, output, tmp_path, caplog, capsys
):
    main(
        [
            "end_of_day_run",
            "--files",
            "--input",
            downloads,
            "--output",
            output,
            *DATE_ARGS,
            *SIZE_ARGS,
        ]
    )
    handover_dir = tmp_path / "files"
    ignore_checksums = shutil.ignore_patterns("*.crc")
    shutil.copytree(
        Path(output, "prices.csv", "name=ALFA-B"),
        handover_dir / "ALFA-B-prices.csv",
        ignore=ignore_checksums,
    )
    for name in ("deals.csv", "instruments.csv"):
        shutil.copytree(Path(output, name), handover_dir / name)
    # Add one synthetic deal with an unknown instrument and one deliberately malformed line.
    terms = "P;A;C;2024-06-21;1.0;XHEX;EUR;100.0"
    (handover_dir / "deals.csv" / "more.csv").write_text(
        f"1;2;5;77;{terms}\r\n1;2;five;0;{terms}\r\n", newline=""
    )

    file_args = [
        "--files",
        "--input",
        str(handover_dir),
        "--output",
        str(handover_dir),
        "--save",
        *DATE_ARGS,
    ]
    detail_queries = ["value_deal_file", "deal_position_changes", "unvalued_deals"]
    with caplog.at_level(logging.INFO, "strikebook"):
        for query in ("margin_calls", *detail_queries, "daily_closes"):
            main([query, *file_args])
    assert (
        read_report(handover_dir) == read_report(output)
        and "deals_left_out=2, malformed_lines={'deals.csv': 1}" in caplog.text
    )
    deal_rows, valued_rows, unvalued_rows = (
        stored(f"{handover_dir}/results", name) for name in detail_queries
    )
    assert (
        len(deal_rows),
        len(valued_rows),
        [row["reason"] for row in unvalued_rows],
    ) == (2001, 2000, ["unknown_instrument"])
    net_margin = sum(
        (row["position_change"] or 0)
        * ((row["buyer_id"] == 1) - (row["seller_id"] == 1))
        for row in deal_rows
    )
    assert f"CPTY 0001;{round(net_margin, 2)}\n" in read_report(output)

    for price_path in (handover_dir / "ALFA-B-prices.csv").glob("*.csv"):
        price_path.write_text(price_path.read_text().replace(".", ","))
    with caplog.at_level(logging.INFO, "strikebook"):
        main(["margin_calls", *file_args])
    assert (
        "deals_left_out=2002, malformed_lines={'deals.csv': 1, 'prices.csv': 4}"
        in caplog.text
    )

    with pytest.raises(SystemExit):
        main(["net_positions", *file_args])
    assert (
        "needs the column `traded_at`, which hand-over files lack"
        in capsys.readouterr().err
    )


@pytest.mark.usefixtures("spark")
def test_output_dir_is_required_only_for_queries_that_write(empty_dir, capsys):
    main(["net_positions", "--input", empty_dir])
    with pytest.raises(SystemExit):
        main(["margin_calls", "--input", empty_dir])
    assert "needs an output folder" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_query"],
        ["margin_calls", "--yesterday", "2030-01-01"],
        ["margin_calls", "--save"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--input", "anywhere"])


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"| `{name}` |" not in readme] == []
