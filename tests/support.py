"""Shared test helpers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane import definitions
from heliovane.sources.inputs import Inputs
from heliovane.sources.readers import FileSource
from heliovane.sources.schemas import SCHEMAS

START = datetime(2025, 5, 1)
# Exclusive end of the default training period.
CUTOFF = datetime(2025, 5, 2)
# This time zone has a DST gap within the test data's date range, which must not affect any result.
SESSION_ZONE = "Europe/Berlin"
Rows = Sequence[Mapping[str, Any]]


def at(hours: float = 0, minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(days=days, hours=hours, minutes=minutes)


def make_df(spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow so that reading it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def add_parquet_file(folder: Path, table: str, rows: Rows) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_inputs(folder: Path, **tables: Rows) -> str:
    """Write all input tables and return the folder path. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def write_objects(folder: Path, objects: Rows) -> str:
    """Write object table rows as files, with modification times in the session time zone; return the folder path."""
    for row in objects:
        path = folder / row["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((row["content"] or "").encode())
        os.utime(
            path,
            (
                0,
                row["modified_time"].replace(tzinfo=ZoneInfo(SESSION_ZONE)).timestamp(),
            ),
        )
    return str(folder)


def altered(spark, folder, output_dir, table, transform):
    """Return the inputs in ``folder`` with one table replaced by a transformed copy written under ``output_dir``."""
    transform(Inputs(spark, folder).read(table)).write.parquet(
        path := str(output_dir / table)
    )
    return Inputs(spark, folder, {table: FileSource(path)})


def inputs_with_altered_future_labels(spark, folder, output_dir, trade_type):
    """Return the inputs in ``folder`` with one trade type's labels perturbed after the training period."""
    after_cutoff = (
        "info_date > '2025-05-01' OR info_date = '2025-05-01' AND info_time = '24:00'"
    )
    value = F.expr(
        f"IF(trade_type = '{trade_type}' AND ({after_cutoff}), value / 9, value)"
    ).cast("decimal(12, 3)")
    return altered(
        spark,
        folder,
        output_dir,
        "market_rows",
        lambda df: df.withColumn("value", value),
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``folder``."""
    with connect_duckdb(folder) as connection:
        return connection.sql(definitions.build_sql_query(name)).to_arrow_table()


def frame(df: DataFrame, *order_by: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, optionally sorted by the given columns."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order_by), ignore_index=True) if order_by else pdf


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame, including operator details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_column(df: DataFrame, name: str, *order_by: str) -> list[Any]:
    """Collect a column into a list, ordered by ``date_time`` by default."""
    return [
        row[0]
        for row in df.orderBy(*(order_by or ["date_time"])).select(name).collect()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if f.type != pa.float64() and not pa.types.is_list(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if actual_col.type == pa.float64():
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col == expected_col, name


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def error_ratio(predictions, training, keys=("province",)):
    """Return the mean absolute error relative to a baseline that predicts each series' mean training power."""
    means = training.groupby(list(keys), as_index=False).power.mean()
    return (predictions.predicted - predictions.actual).abs().mean() / (
        predictions.merge(means).eval("power - actual")
    ).abs().mean()


def run_together(
    func: Callable[..., Any], cases: Iterable[tuple[Any, ...]]
) -> dict[tuple[Any, ...], Future]:
    """Run ``func`` on all cases concurrently, since query planning dominates job runtime on small inputs."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, *case) for case in cases}
