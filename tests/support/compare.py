"""Helpers for order-independent comparison of query results."""

import math

from pyspark.sql import DataFrame


def collect_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows_equal(actual, expected, tolerance=1e-11):
    """Assert that rows are equal, ignoring order. Floats may differ by a relative 1e-8 or an absolute ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows) if hasattr(rows, "schema") else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 9) for value in row if isinstance(value, float)
    ]
