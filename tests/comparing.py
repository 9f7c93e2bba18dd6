"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Compare rows as multisets, using `repr` so NaN equals NaN and 0.0, -0.0 and 0 all differ."""
    actual, expected = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    unexpected = sorted(actual - expected)
    missing = sorted(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:4]}; "
        f"{len(missing)} missing rows, such as {missing[:4]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)
