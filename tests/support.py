"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlake.sources.literal import create_local_df
from crashlake.sources.tables import SCHEMAS


def create_raw_table(
    spark: SparkSession, name: str, rows: Iterable[Mapping], **defaults: object
) -> DataFrame:
    """Create a raw table from partial rows, with sequential line numbers and nulls where no value or default is set."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    records = (
        {"line_no": line_no, "millesime": 2023, **defaults, **row}
        for line_no, row in enumerate(rows, start=1)
    )
    return create_local_df(
        spark,
        ([row.get(column) for column in columns] for row in records),
        SCHEMAS[name],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, column order and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (
                (0, 0)
                if value is None
                else (1, round(value, 6) if isinstance(value, float) else value)
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def haversine_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance in meters in pure Python."""
    sin_half_dlat = math.sin(math.radians(lat2 - lat1) / 2)
    sin_half_dlon = math.sin(math.radians(lon2 - lon1) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2
        + sin_half_dlon**2 * math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    )
    return 2 * 6_371_000 * math.asin(min(1.0, half_chord))


def list_parquet_files(directory: Path) -> set[Path]:
    """Recursively list the Parquet part files under ``directory``."""
    return set(directory.rglob("part-*.parquet"))


def write_in_batches(
    data_dir: str, output_dir: Path, table_name: str, labels: Sequence
) -> Iterator:
    """Write a table to ``output_dir`` in shuffled, overlapping batches, yielding one label after each batch."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = Random(5).sample(range(len(table)), len(table))
    (output_dir / f"{table_name}.parquet").mkdir()
    for batch_id, label in enumerate(labels):
        batch_indices = (
            shuffled_indices[batch_id :: len(labels)]
            + shuffled_indices[: len(shuffled_indices) // 10]
        )
        pq.write_table(
            table.take(batch_indices),
            output_dir / f"{table_name}.parquet" / f"piece-{batch_id}.parquet",
        )
        yield label
