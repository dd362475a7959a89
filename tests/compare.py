"""Helpers for comparing DataFrame results as multisets, ignoring row order."""

import math

DEGREE_COLUMNS = ("lon", "lat", "xmin", "ymin", "xmax", "ymax")
METRE_COLUMNS = ("easting", "northing")


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row):
    rounded_floats = [f"{value:.3f}" for value in row if isinstance(value, float)]
    return (
        repr([value for value in row if not isinstance(value, float)]),
        rounded_floats,
    )


def _values_match(column, a, b):
    if not (isinstance(a, float) and isinstance(b, float)):
        return a == b
    if column.endswith(DEGREE_COLUMNS + METRE_COLUMNS):
        is_close = math.isclose(
            a, b, rel_tol=0, abs_tol=1e-6 if column in METRE_COLUMNS else 1e-10
        )
    else:
        is_close = math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-6)
    return is_close or (math.isnan(a) and math.isnan(b))


def assert_rows_equal(df, expected_rows):
    columns = df.columns
    actual = sorted(collect_rows(df), key=_order)
    expected = sorted(map(tuple, expected_rows), key=_order)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_match, columns, a, b))
    ]
    assert (len(actual), mismatches[:3]) == (
        len(expected),
        [],
    ), f"{len(mismatches)} rows of {columns} differ, first {mismatches[:2]}"
