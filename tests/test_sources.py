import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from strikebook.sources import handover, raw
from strikebook.sources.lines import parse_prices, parse_series
from strikebook.sources.schemas import TEXT_LINES
from strikebook.workspace import new_scratch_path, get_shared_folder
from tests.awkward import (
    PRICE_HEADER,
    make_price_line,
    make_series_line,
    make_text_lines,
)
from tests.frames import TODAY, configured, make_df, collect_sorted_rows

# All file contents in this module are synthetic, and the malformed lines are intentional.

AMOUNT_SCHEMA = {"key": "int", "amount": "bigint"}


def test_parse_series_validates_all_fields_regardless_of_column_pruning(spark):
    valid = [
        make_series_line(),
        make_series_line(strike="-12.50"),
        make_series_line(expiry="", strike=""),
        make_series_line(product='"Q'),
    ]
    malformed = [
        make_series_line(strike=text) for text in ("1e3", "+1", "1.", "1,5", "NaN", "٣")
    ]
    malformed += [
        make_series_line(expiry=text) for text in ("20190229", "2019-10-18", "2019101")
    ]
    malformed += [
        make_series_line() + " ",
        make_series_line()[:-4],
        "!" + make_series_line(),
    ]
    malformed += [make_series_line().replace(" 2019 ", " 2147483648 ")]
    parsed = parse_series(
        make_df(spark, TEXT_LINES, make_text_lines({"any": valid + malformed}))
    )
    assert collect_sorted_rows(parsed.select("line_id")) == [(0,), (3,), (6,), (9,)]
    assert collect_sorted_rows(
        parsed.select("line_id", "product", "expiry", "current_strike")
    )[1:] == [
        (3, "ALFA0", date(2019, 10, 18), -12.5),
        (6, "ALFA0", None, None),
        (9, '"Q', date(2019, 10, 18), 250.0),
    ]


def test_parse_prices_extracts_equity_from_file_name(spark):
    lines = [
        "sep=;",
        PRICE_HEADER,
        make_price_line(TODAY, 4.5) + "\r",
        make_price_line(TODAY, "4,5"),
        make_price_line("", 4.5),
    ]
    files = {
        name: lines
        for name in ("AB-1-R-2019-03-26-2019-09-27.csv", "AB-2019-09-27.csv")
    }
    parsed = parse_prices(make_df(spark, TEXT_LINES, make_text_lines(files)))
    assert collect_sorted_rows(
        parsed.select("equity", "price_date", "close_price", "trades")
    ) == [("AB-1-R", TODAY, 4.5, 3)]


def test_line_ids_preserve_order_when_files_are_split_across_tasks(spark, tmp_path):
    line_counts = {"a b+c%.txt": 3000, "b.txt": 1234, "c.txt": 7}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{number}\r\n" for number in range(count)), newline=""
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        lines = collect_sorted_rows(raw.read_lines(spark, str(tmp_path), "*.txt"))
    for name, count in line_counts.items():
        assert [text for _, file_name, text in lines if file_name == name] == [
            str(number) for number in range(count)
        ]


def test_read_vendor_codes_resolves_columns_by_header_and_drops_malformed_rows(
    spark, tmp_path
):
    (tmp_path / raw.VENDOR_CODES_FILE).write_text(
        "LEGAL PRODUCT GROUP;PRODUCT ID;NAME\nG;A;x\nG;B\nG;C;x;y\nH;D;\n"
    )
    assert collect_sorted_rows(raw.read_vendor_codes(spark, str(tmp_path))) == [
        ("A", "G"),
        ("D", "H"),
    ]


def test_product_map_falls_back_to_default_and_rejects_conflicting_mappings(
    spark, tmp_path
):
    assert (
        dict(collect_sorted_rows(raw.read_product_map(spark, str(tmp_path))))
        == raw.DEFAULT_PRODUCT_MAP
    )
    (tmp_path / raw.PRODUCT_MAP_FILE).write_text("PRODUCT;FILE_PREFIX\nA;X\nA;X\nB;X\n")
    assert collect_sorted_rows(raw.read_product_map(spark, str(tmp_path))) == [
        ("A", "X"),
        ("B", "X"),
    ]
    (tmp_path / raw.PRODUCT_MAP_FILE).write_text("PRODUCT;FILE_PREFIX\nA;X\nA;Y\n")
    with pytest.raises(ValueError, match="more than one equity"):
        raw.read_product_map(spark, str(tmp_path))


def test_handover_round_trip_preserves_values(spark, output):
    names = [
        " lead",
        "trail ",
        " ",
        "a;b",
        '"',
        '"q"',
        'a""b',
        "back\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "end\r",
    ]
    names += [
        "Åbo 确认 🙂",
        "#hash",
        "null",
        "\ttab",
        "../up",
        "x" * 5000,
        "",
        "_hidden",
    ]
    rows = [
        (date(1500 + n, 2, 3), (0.1 + 0.2) * 10.0 ** (20 * n - 200), name)
        for n, name in enumerate(names)
    ]
    prices = make_df(spark, handover.PRICES_LAYOUT.columns, rows)
    handover.PRICES_LAYOUT.write(prices, output)
    assert collect_sorted_rows(handover.PRICES_LAYOUT.read(spark, output)) == rows
    handover.PRICES_LAYOUT.write_by(prices, output, "equity", [col("price_date")])
    assert collect_sorted_rows(handover.PRICES_LAYOUT.read(spark, output)) == rows
    assert (
        len(list(Path(handover.PRICES_LAYOUT.path(output)).glob("name=*")))
        == len(names) - 4
    )
    handover.PRICES_LAYOUT.name_subfolders(spark, output)
    assert collect_sorted_rows(handover.PRICES_LAYOUT.read(spark, output)) == rows
    assert Path(handover.PRICES_LAYOUT.path(output), "null-prices.csv").is_dir()


@pytest.mark.parametrize(
    "names",
    [["A", " lead", "trail ", "a;b", '"', "x\ny", "Åbo 确认", "../up", ""], ["x\ny"]],
)
def test_write_named_on_mounted_path_skips_rename_and_matches_csv_writer(
    spark, tmp_path, monkeypatch, names
):
    rows = [
        (date(2019, 9, day), 0.1 * day, name) for day in (3, 1, 2) for name in names
    ]
    prices = make_df(spark, handover.PRICES_LAYOUT.columns, rows)

    def write_and_read_files(output_dir):
        handover.PRICES_LAYOUT.write_named(
            prices, str(output_dir), "equity", "price_date"
        )
        assert collect_sorted_rows(
            handover.PRICES_LAYOUT.read(spark, str(output_dir))
        ) == sorted(rows)
        return {
            file.parent.name: file.read_bytes()
            for file in output_dir.glob("prices.csv/*-prices.csv/part-*")
        }

    with monkeypatch.context() as patch:
        patch.setattr(handover.filesystem, "mounted_path", lambda spark, path: None)
        patch.setattr(handover, "task_count", lambda spark: 1)
        expected = write_and_read_files(tmp_path / "renamed")
    monkeypatch.delattr(handover.filesystem, "rename_within")
    stale_prices = make_df(
        spark, handover.PRICES_LAYOUT.columns, [(TODAY, 1.0, "GONE")]
    )
    handover.PRICES_LAYOUT.write_named(
        stale_prices, str(tmp_path / "in place"), "equity", "price_date"
    )
    assert write_and_read_files(tmp_path / "in place") == expected


@pytest.mark.parametrize(
    "names",
    [["A", " lead", "a;b", '"', "x\ny", "Åbo 确认", "../up", "", None], ["x\ny"], []],
)
def test_partitioned_write_on_mounted_path_bypasses_hadoop_with_identical_output(
    spark, tmp_path, monkeypatch, names
):
    closes = [(date(2019, 9, day), 0.1 * day) for day in (3, 1, 2, 2)] + [
        (TODAY, None),
        (None, None),
    ]
    rows = [(*close, name) for close in closes for name in names]

    def write_and_read_files(output_dir, rows):
        prices = make_df(spark, handover.PRICES_LAYOUT.columns, rows)
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
            handover.PRICES_LAYOUT.write_by(
                prices, str(output_dir), "equity", [desc("price_date")]
            )
        entries = output_dir.glob("prices.csv/[!.]*")
        return {
            entry.name: [file.read_bytes() for file in sorted(entry.glob("part-*"))]
            for entry in entries
        }

    with monkeypatch.context() as patch:
        patch.setattr(handover.filesystem, "mounted_path", lambda spark, path: None)
        expected = write_and_read_files(tmp_path / "hadoop", rows)
    write_and_read_files(tmp_path / "in place", [(TODAY, 1.0, "GONE")])
    assert write_and_read_files(tmp_path / "in place", rows) == expected
    # Hadoop creates a checksum file next to every file it writes, so none should exist here.
    assert not list(tmp_path.glob("in place/prices.csv/name=*/.*"))


def test_skewed_equity_is_written_by_multiple_tasks(spark, output):
    prices = spark.range(3000).selectExpr(
        "date_from_unix_date(int(id)) AS price_date", "1D AS price", "'A' AS equity"
    )
    handover.PRICES_LAYOUT.write_by(prices, output, "equity", [col("price_date")])
    assert len(list(Path(output).glob("prices.csv/name=A/part-*"))) > 3
    assert collect_sorted_rows(
        handover.PRICES_LAYOUT.read(spark, output)
    ) == collect_sorted_rows(prices)


def test_failed_write_exposes_no_partial_output(spark, output, monkeypatch):
    original_publish = handover._publish

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("disk full")

    monkeypatch.setattr(handover, "_publish", publish_and_fail)
    with pytest.raises(Exception, match="disk full"):
        handover.PRICES_LAYOUT.write_by(
            make_df(spark, handover.PRICES_LAYOUT.columns, [(TODAY, 1.0, "A")]),
            output,
            "equity",
            [],
        )
    assert (
        handover.PRICES_LAYOUT.read(spark, output).isEmpty()
        and not Path(output, "prices.csv", "_SUCCESS").exists()
    )


def test_nulls_and_empty_strings_stay_distinct_in_multiline_records(spark, output):
    fields = ("", None, None, math.inf, "", None, None)
    rows = [(1, "one line", *fields), (2, "two\nlines", *fields)]
    handover.INSTRUMENTS_LAYOUT.write(
        make_df(spark, handover.INSTRUMENTS_LAYOUT.columns, rows), output
    )
    assert collect_sorted_rows(handover.INSTRUMENTS_LAYOUT.read(spark, output)) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_unbalanced_quote_drops_only_its_row_when_file_is_split_across_tasks(
    spark, tmp_path, line_end
):
    valid_lines = [f"2019-09-27;{number};GOOD" for number in range(1000)]
    malformed_lines = [
        '"2019-09-27;1;FIRST',
        '2019-09-27;1;"LAST',
        '2019-09-27;1;IN"SIDE',
    ]
    content = line_end.join(
        [
            "DATE;PRICE;EQUITY",
            valid_lines[0],
            *malformed_lines,
            "",
            *valid_lines[1:],
            "",
        ]
    )
    Path(handover.PRICES_LAYOUT.path(str(tmp_path))).write_text(content, newline="")
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        prices_file = handover.PRICES_LAYOUT.open(spark, str(tmp_path)).watched()
        valid_df = prices_file.rows
        assert collect_sorted_rows(valid_df) == [
            (TODAY, number, "GOOD") for number in range(1000)
        ]
        assert (
            collect_sorted_rows(prices_file.malformed) == list(zip(malformed_lines))
            and prices_file.malformed_count() == 3
        )
        assert valid_df.select(spark_partition_id()).distinct().count() > 3


def test_malformed_handover_rows_are_dropped_regardless_of_column_pruning(
    spark, tmp_path
):
    lines = ["2019-09-27;1.5;GOOD", ";;EMPTY"]
    lines += [
        "2019-02-30;1.5;DATE",
        "2019-09-27;one;PRICE",
        "2019-09-27;1.5",
        ";1;LONG;x",
    ]
    Path(handover.PRICES_LAYOUT.path(str(tmp_path))).write_text(
        "\n".join(["DATE;PRICE;EQUITY", *lines])
    )
    prices = handover.PRICES_LAYOUT.read(spark, str(tmp_path))
    assert collect_sorted_rows(prices.select("equity")) == [("EMPTY",), ("GOOD",)]
    assert prices.count() == 2


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory configured.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
