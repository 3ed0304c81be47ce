"""Helpers for running the reference SQL in DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from strikebook.statements import load_statement

# A sum on a half-cent boundary may round either way, depending on floating-point summation order.
ROUNDED_COLUMNS = {
    "margin_call",
    "original_call",
    "unguarded_call",
    "first_call",
    "final_call",
}


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_statement(name: str, folder: str) -> pa.Table:
    return run_sql(load_statement(name), folder)


def _normalise_result(result: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with naive UTC timestamps, sorted by its non-floating-point columns first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _values_match(left: object, right: object, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, abs_tol: float = 1e-9
) -> None:
    """Assert that both results have the same schema and rows, within floating-point tolerance."""
    actual = _normalise_result(actual)
    expected = _normalise_result(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        pairs = list(zip(actual[name].to_pylist(), expected[name].to_pylist()))
        mismatches = [
            index
            for index, pair in enumerate(pairs)
            if not _values_match(*pair, abs_tol)
        ]
        if name in ROUNDED_COLUMNS and len(mismatches) <= len(pairs) // 1000:
            mismatches = [
                index
                for index in mismatches
                if not _values_match(*pairs[index], 0.0101)
            ]
        assert not mismatches, (
            f"{name} differs in {len(mismatches)} rows, such as {actual.slice(mismatches[0], 1).to_pylist()}"
            f" against {expected.slice(mismatches[0], 1).to_pylist()}"
        )
