"""Helpers for running Spark jobs and DuckDB queries and comparing their results."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from covercast.plans.definitions import with_shared_ctes
from covercast.sources.schemas import SCHEMAS


def run_cases_concurrently(
    func: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run ``func`` on the cases concurrently, since one job on small tables leaves most cores idle.

    An exception is captured in its case's future, so it fails only the test that reads that result.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def run_sql(folder: str | Path, query: str, **tables: pa.Table) -> pa.Table:
    """Run a self-contained DuckDB query over the tables in ``folder`` and any extra ``tables``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(query))


def query_rows(folder: str | Path, query: str, **tables: pa.Table) -> list[tuple]:
    """Return the rows of a query that may reference the shared CTEs, such as ``observations``."""
    result = run_sql(folder, with_shared_ctes(query), **tables)
    return list(zip(*(column.to_pylist() for column in result.columns)))


def compare_to_weekday_means(folder: str, forecast: pa.Table) -> tuple[float, float]:
    """Score a forecast against the weekday means that have at least eight observations.

    Return the correlation, and the RMSLE relative to a baseline that predicts the overall mean.
    """
    [(request_ids,)] = query_rows(folder, "SELECT list(id ORDER BY id) FROM requests")
    assert sorted(forecast["id"].to_pylist()) == request_ids
    assert np.isfinite(forecast["visitors"].to_numpy()).all()
    query = """
        SELECT corr(visitors, mean_visitors),
               sqrt(avg(pow(ln((1 + greatest(visitors, 0)) / (1 + mean_visitors)), 2))
                    / avg(pow(ln((1 + overall) / (1 + mean_visitors)), 2)))
        FROM (SELECT *, (SELECT avg(visitors) FROM observations) AS overall FROM result)
        JOIN requests USING (id) JOIN weekday_statistics USING (air_store_id, dow)
        WHERE count_observations >= 8
    """
    (scores,) = query_rows(folder, query, result=forecast)
    return scores


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_stored_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including files no longer in use."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [field.name for field in actual.schema if _is_exact(field.type)]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _is_exact(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_list(data_type))


def _assert_same_column(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_column(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    left, right = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if _is_exact(actual.type):
        np.testing.assert_array_equal(left, right, err_msg=name)
    else:
        tolerance = 1e-6 if actual.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            left, right, tolerance, tolerance, equal_nan=False, err_msg=name
        )
