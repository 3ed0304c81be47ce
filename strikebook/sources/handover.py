"""Readers and writers for the semicolon-delimited CSV files passed between jobs and to external systems.

Each record is one line, so files are splittable and a malformed line does not affect other records. The rare rows with
embedded line breaks are written to a separate subdirectory, which is the only one read in multiline mode.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    sha1,
    sort_array,
    split,
    struct,
    to_csv,
    when,
)

from strikebook.operators.projection import with_columns_no_pushdown
from strikebook.results import get_observed_metric
from strikebook.session import temporary_defaults
from strikebook.sources import filesystem, schemas
from strikebook.workspace import spill, repartition_fixed, task_count

# These options preserve whitespace, quotes and line breaks inside values on a round trip.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^;"]*+);'
_MULTILINE = "multiline"
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# With the default open cost, a task reads at most 32 files, however small they are.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "256k"}


@dataclass(frozen=True)
class CsvFile:
    """A parsed CSV file. `records` holds each raw `line`, its typed fields and the `is_sound` validity flag."""

    records: DataFrame
    columns: list[str]
    seen: Observation | None = None

    @property
    def rows(self) -> DataFrame:
        """The well-formed records."""
        malformed_metric = count_if(~col("is_sound")).alias("malformed")
        records_df = (
            self.records.observe(self.seen, malformed_metric)
            if self.seen
            else self.records
        )
        return records_df.filter("is_sound").select(*self.columns)

    @property
    def malformed(self) -> DataFrame:
        """The raw lines of the malformed records."""
        return self.records.filter("NOT is_sound").select("line")

    def watched(self) -> "CsvFile":
        """Return a copy that observes the malformed count during a single action on `rows`, avoiding an extra scan."""
        return replace(self, seen=Observation())

    def stored(self, columns: Sequence[str] = ()) -> "CsvFile":
        """Materialize the given `columns` (all by default) so they can be reused without reparsing the file."""
        selected_cols = list(columns or self.columns)
        with temporary_defaults(self.records.sparkSession, _SMALL_FILES_CONF):
            return CsvFile(
                spill(
                    self.records.selectExpr(
                        *selected_cols, "is_sound", "IF(is_sound, NULL, line) AS line"
                    )
                ),
                selected_cols,
            )

    def malformed_count(self) -> int:
        """Return the number of malformed lines. After `watched()`, an action must run on `rows` first."""
        count = get_observed_metric(self.seen, "malformed") if self.seen else None
        return self.malformed.count() if count is None else count


@dataclass(frozen=True)
class CsvLayout:
    """The file name, schema and headers of a CSV dataset. Headers default to the uppercase column names."""

    name: str
    columns: dict[str, str]
    headings: dict[str, str] = field(default_factory=dict)

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}"

    def write(self, df: DataFrame, folder: str) -> None:
        """Write `df` in parallel, overwriting existing output."""
        self._write(df, folder, lambda rows, path: self._writer(rows).csv(path))

    def write_one_file(self, df: DataFrame, folder: str, order: str) -> None:
        """Write a single sorted file. This runs in one task, so it is intended for reports."""
        self._writer(df.repartition(1).sortWithinPartitions(order)).csv(
            self.path(folder)
        )

    def write_by(
        self, df: DataFrame, folder: str, key: str, order: list[Column]
    ) -> None:
        """Write `df` partitioned by `key` into `name=<value>` directories, hashing values that aren't path-safe.

        Large partitions are split into multiple files by range partitioning on `order`.
        """
        sorted_df = (
            df.withColumn("name", _safe_partition_value(key))
            .repartitionByRange(task_count(df.sparkSession), "name", *order)
            .sortWithinPartitions("name", *order)
        )
        self._write(sorted_df, folder, self._save_by_name)

    def write_named(self, df: DataFrame, folder: str, key: str, newest_by: str) -> None:
        """Write one `<value>-<layout name>` directory per value of `key`. Each value must have few rows.

        Spark's writer cannot customize directory names, so they must be renamed sequentially. On a mounted file system
        it also spawns several processes per directory, so in that case the tasks write the files directly.
        """
        local_path = filesystem.mounted_path(df.sparkSession, self.path(folder))
        if local_path is None:
            self.write_by(df, folder, key, [desc(newest_by)])
            self.name_subfolders(df.sparkSession, folder)
            return
        header = ";".join(map(self._heading, self.columns))
        suffix = self.name

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, text in zip(
                    batch["name"].to_pylist(), batch["text"].to_pylist()
                ):
                    _publish(
                        Path(local_path, f"{name}-{suffix}", "part-00000.csv"),
                        header,
                        [text],
                    )
                yield batch.slice(0, 0)

        def save(rows: DataFrame, path: str) -> None:
            line_struct = struct(
                newest_by, to_csv(struct(*self.columns), _CSV_OPTIONS).alias("line")
            )
            text = array_join(
                sort_array(collect_list(line_struct), asc=False)["line"], "\n"
            )
            files_df = (
                repartition_fixed(
                    rows.withColumn("name", _safe_partition_value(key)), "name"
                )
                .groupBy("name")
                .agg(text.alias("text"))
            )
            # This writer receives no rows; it only clears the existing output and writes the success marker.
            writer = (
                files_df.mapInArrow(write_files, files_df.schema)
                .write.mode("overwrite")
                .partitionBy("name")
            )
            writer.option("partitionOverwriteMode", "static").text(path)

        self._write(df, folder, save)

    def name_subfolders(self, spark: SparkSession, folder: str) -> None:
        """Rename the partition directories created by `write_by` to `<value>-<layout name>`."""
        partition_dirs = (
            name
            for name in filesystem.list_names(spark, self.path(folder))
            if name.startswith("name=")
        )
        renames = {
            name: f"{name.removeprefix('name=')}-{self.name}" for name in partition_dirs
        }
        filesystem.rename_within(spark, self.path(folder), renames)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the well-formed rows; see `open`."""
        return self.open(spark, folder).rows

    def open(self, spark: SparkSession, folder: str) -> CsvFile:
        """Open this layout's file or directory in `folder`, falling back to all paths matching `*-<name>`.

        Lines may end in LF or CRLF. A line is well formed if its quotes are balanced and it has the expected number of
        fields, each empty or castable to its declared type. All fields are validated, whichever ones a query selects.
        """
        path = self.path(folder)
        input_path = (
            path
            if filesystem.exists(spark, path)
            else f"{folder}/{{{self.name},*-{self.name}}}"
        )
        # Cap listing parallelism: Spark would launch one task per subdirectory, and there is one per equity.
        with temporary_defaults(
            spark, {_LISTING_PARALLELISM_SETTING: str(task_count(spark))}
        ):
            text_df = spark.read.text(input_path, recursiveFileLookup=True)
        if filesystem.exists(spark, f"{path}/{_MULTILINE}"):
            is_single_line = ~col("_metadata.file_path").rlike(
                f"/{re.escape(self.name)}/{_MULTILINE}/[^/]*$"
            )
            records_df = self._split(text_df.filter(is_single_line)).unionByName(
                self._read_multiline(spark, path)
            )
        else:
            records_df = self._split(text_df)

        casts = (
            f"try_cast(_{name} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        typed_df = records_df.selectExpr("*", *casts)
        non_string_cols = (
            name for name, dtype in self.columns.items() if dtype != "string"
        )
        checks = [
            "is_complete",
            *(
                f"({name} IS NOT NULL OR coalesce(_{name}, '') = '')"
                for name in non_string_cols
            ),
        ]
        return CsvFile(
            with_columns_no_pushdown(typed_df, is_sound=expr(" AND ".join(checks))),
            list(self.columns),
        )

    def _heading(self, name: str) -> str:
        return self.headings.get(name, name.upper())

    def _writer(self, df: DataFrame, *partition_cols: str) -> DataFrameWriter:
        renamed_df = df.select(
            *(col(name).alias(self._heading(name)) for name in self.columns),
            *partition_cols,
        )
        writer = renamed_df.write.mode("overwrite").partitionBy(*partition_cols)
        return writer.options(**_CSV_OPTIONS, partitionOverwriteMode="static")

    def _save_by_name(self, rows: DataFrame, path: str) -> None:
        """Write one partition directory per `name`. `rows` must be sorted by `name` within each partition.

        On a mounted file system, Hadoop without its native library spawns a `chmod` process for every directory, file
        and checksum, which costs far more than writing the data. In that case the tasks write the files directly to a
        hidden staging directory, and the output is committed once all tasks have succeeded.
        """
        local_path = filesystem.mounted_path(rows.sparkSession, path)
        if local_path is None:
            self._writer(rows, "name").csv(path)
            return
        header = ";".join(map(self._heading, self.columns))
        staging_dir = Path(local_path, f"_{uuid.uuid4().hex}")

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part_file = f"part-{TaskContext.get().partitionId():05d}.csv"
            pairs = (
                zip(
                    *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
                )
                for batch in batches
            )
            for name, group in groupby(chain.from_iterable(pairs), key=itemgetter(0)):
                _publish(
                    staging_dir / f"name={name or _NULL_PARTITION_NAME}" / part_file,
                    header,
                    map(itemgetter(1), group),
                )
            return iter(())

        lines_df = rows.select(
            "name", to_csv(struct(*self.columns), _CSV_OPTIONS).alias("line")
        )
        # This writer receives no rows; it only clears the existing output.
        writer = (
            lines_df.mapInArrow(write_files, lines_df.schema)
            .write.mode("overwrite")
            .partitionBy("name")
        )
        writer.option("partitionOverwriteMode", "static").option(
            _SUCCESS_MARKER_SETTING, False
        ).text(path)
        for partition_dir in list(staging_dir.glob("name=*")):
            partition_dir.rename(Path(local_path, partition_dir.name))
        # The staging directory doesn't exist if there were no rows, and a stale task attempt may still be writing to it.
        with suppress(OSError):
            staging_dir.rmdir()
        filesystem.write_marker(rows.sparkSession, f"{path}/_SUCCESS", "")

    def _write(
        self, df: DataFrame, folder: str, save: Callable[[DataFrame, str], None]
    ) -> None:
        joined_strings = concat_ws(
            "", *(name for name, dtype in self.columns.items() if dtype == "string")
        )
        is_multiline = joined_strings.contains("\n") | joined_strings.contains("\r")
        observation = Observation()
        observed_df = df.observe(observation, count_if(is_multiline).alias("breaks"))
        save(observed_df.filter(~is_multiline), self.path(folder))
        multiline_count = get_observed_metric(observation, "breaks")
        if multiline_count or (
            multiline_count is None and not df.filter(is_multiline).isEmpty()
        ):
            self._writer(df.filter(is_multiline)).csv(
                f"{self.path(folder)}/{_MULTILINE}"
            )

    def _split(self, text: DataFrame) -> DataFrame:
        """Split lines into fields, returning `line`, the `is_complete` flag and a `_<column>` string per field."""
        line = col("line")
        terminated_line = concat("line", lit(";"))
        header_pattern = (
            f'(?i)\\A"?{re.escape(self._heading(next(iter(self.columns))))}"?;'
        )
        lines_df = text.select(col("value").alias("line")).filter(
            (line != "") & ~line.rlike(header_pattern)
        )
        quoted_fields = when(
            terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
            regexp_extract_all(terminated_line, lit(_FIELD_PATTERN)),
        )
        split_df = with_columns_no_pushdown(
            lines_df,
            fields=when(line.contains('"'), quoted_fields).otherwise(split(line, ";")),
        )

        def unquote_sql(value: str, dtype: str) -> str:
            if dtype != "string":
                return f"""btrim({value}, '"')"""
            unescaped = (
                f"""replace(substr({value}, 2, length({value}) - 2), '""', '"')"""
            )
            return f"""CASE WHEN startswith({value}, '"') THEN {unescaped} WHEN {value} != '' THEN {value} END"""

        fields = enumerate(self.columns.items())
        field_exprs = (
            f"{unquote_sql(f'get(fields, {index})', dtype)} AS _{name}"
            for index, (name, dtype) in fields
        )
        return split_df.selectExpr(
            "line",
            f"array_size(fields) <=> {len(self.columns)} AS is_complete",
            *field_exprs,
        )

    def _read_multiline(self, spark: SparkSession, path: str) -> DataFrame:
        raw_cols = [f"_{name}" for name in self.columns]
        reader = spark.read.schema(
            schemas.to_ddl(dict.fromkeys([*raw_cols, "line"], "string"))
        ).options(**_CSV_OPTIONS)
        # No value matches this null sentinel, so only unquoted empty fields are null; quoted empty strings are preserved.
        options = {
            "multiLine": True,
            "columnNameOfCorruptRecord": "line",
            "nullValue": "\0" * 64,
        }
        return (
            reader.options(**options)
            .csv(f"{path}/{_MULTILINE}")
            .withColumn("is_complete", isnull("line"))
        )


def _safe_partition_value(key: str) -> Column:
    value = col(key)
    return when(value.rlike(r"\A\p{Alnum}[\w.-]{0,99}\z"), value).otherwise(sha1(value))


def _publish(file: Path, header: str, lines: Iterable[str]) -> None:
    """Write a file atomically, even if two task attempts write it concurrently."""
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_file = file.with_name(f".{uuid.uuid4().hex}")
    with temp_file.open("w", encoding="utf-8", newline="") as stream:
        stream.writelines(f"{line}\n" for line in chain([header], lines))
    temp_file.replace(file)


INSTRUMENTS_LAYOUT = CsvLayout(
    "instruments.csv", schemas.INSTRUMENTS, {"exchange_code": "EXCHANGE"}
)
DEALS_LAYOUT = CsvLayout(
    "deals.csv", {**schemas.TICKET, **schemas.TERMS}, {"exchange_code": "EXCHANGE"}
)
PRICES_LAYOUT = CsvLayout(
    "prices.csv",
    {"price_date": "date", "price": "double", "equity": "string"},
    {"price_date": "DATE"},
)
MARGIN_REPORT_LAYOUT = CsvLayout(
    "margin_calls.csv",
    {"counterpart": "string", "margin_call": "double"},
    {"margin_call": "MARGIN CALL"},
)
CORRECTED_REPORT_LAYOUT = CsvLayout(
    "margin_calls_corrected.csv",
    {**MARGIN_REPORT_LAYOUT.columns, "original_call": "double"},
    {**MARGIN_REPORT_LAYOUT.headings, "original_call": "ORIGINAL CALL"},
)
