"""Helpers for comparing Spark results with reference results computed by DuckDB."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def _to_comparable_values(table: pa.Table, name: str) -> list[str]:
    column = table[name]
    if name == "extras":
        return [
            json.dumps(json.loads(text), sort_keys=True) for text in column.to_pylist()
        ]
    return [
        repr(value)
        for value in (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
    ]


def _sorted_rows(table: pa.Table) -> list[tuple[tuple, tuple]]:
    """Return rows as (non-float values, float values) pairs, sorted by the non-float values."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = zip(
        *(
            _to_comparable_values(table, name)
            for name in table.column_names
            if name not in float_columns
        )
    )
    floats = (
        zip(*(table[name].to_pylist() for name in float_columns))
        if float_columns
        else [()] * table.num_rows
    )
    return sorted(zip(keys, floats), key=lambda row: row[0])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    actual_keys = Counter(row[0] for row in actual_rows)
    expected_keys = Counter(row[0] for row in expected_rows)
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    for (key, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9
        ), key


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str | Path) -> None:
    with connect(data_dir) as connection:
        assert_tables_equal(actual_df.toArrow(), connection.sql(query).to_arrow_table())
