"""Helpers for comparing results with each other and with DuckDB reference queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, in any order, with a float tolerance of 1e-9."""
    assert [_get_field_signature(field) for field in actual.schema] == [
        _get_field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _normalize_and_sort(actual), _normalize_and_sort(expected)
    for name in actual.column_names:
        mismatch_mask = _get_mismatch_mask(actual[name], expected[name])
        sample_indices = np.flatnonzero(mismatch_mask)[:2]
        assert not mismatch_mask.any(), (
            f"{name} differs in {mismatch_mask.sum()} rows: "
            f"{actual.take(sample_indices).to_pylist()} != {expected.take(sample_indices).to_pylist()}"
        )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames have the same schema and exactly the same rows, in any order."""
    assert actual.dtypes == expected.dtypes
    assert sorted(actual.collect(), key=repr) == sorted(expected.collect(), key=repr)


def brute_force_connected_components(edges):
    """Return each node's connected component, and the edges that merged two components (a spanning forest)."""
    components, spanning_edges = {}, []
    for edge in edges:
        left, right = (components.setdefault(node, {node}) for node in edge[:2])
        if left is not right:
            spanning_edges.append(edge)
            components.update(dict.fromkeys(left | right, left | right))
    return components, spanning_edges


def _get_field_signature(field):
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _normalize_and_sort(table):
    """Convert lists to strings and timestamps to integers, then sort rows by the non-float columns first."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            column = pa.array(
                [repr(value) for value in column.to_pylist()], pa.string()
            )
        columns[name] = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        )
    sort_columns = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])


def _get_mismatch_mask(actual, expected):
    nulls_differ = pc.not_equal(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return nulls_differ | pc.not_equal(actual, expected).fill_null(False).to_numpy()
    actual_values = actual.fill_null(0).to_numpy()
    expected_values = expected.fill_null(0).to_numpy()
    return nulls_differ | ~np.isclose(
        actual_values, expected_values, rtol=1e-12, atol=1e-9
    )
