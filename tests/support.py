"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirwatch.session import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from weirwatch.tables import RAW_MESSAGES, SENSOR_DATA, Table

NOON = datetime(2024, 3, 4, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, the reference time for the tests."""
    return NOON + timedelta(seconds=seconds)


def _to_struct_type(schema: Table | str) -> StructType:
    return StructType.fromDDL(schema.schema if isinstance(schema, Table) else schema)


def make_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    struct_type = _to_struct_type(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def frame(spark, schema: Table | str, rows) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), _to_struct_type(schema)
    )


def make_readings_df(spark, rows) -> DataFrame:
    """Build readings from ``(sensor_id, seconds, value)``, with IDs from 1 and ingestion time equal to event time."""
    records = [
        (
            reading_id,
            sensor_id,
            None if value is None else str(value),
            at(seconds),
            at(seconds),
        )
        for reading_id, (sensor_id, seconds, value) in enumerate(rows, start=1)
    ]
    return frame(spark, SENSOR_DATA, records)


def make_raw_rows(payloads, first_seq: int = 1) -> list[tuple]:
    """Build raw message rows, one second apart, from dicts or pre-encoded bytes."""
    encoded = (
        item if isinstance(item, bytes) else json.dumps(item).encode()
        for item in payloads
    )
    return [
        (seq, "telemetry", payload, at(seq))
        for seq, payload in enumerate(encoded, start=first_seq)
    ]


def make_raw_df(spark, payloads, first_seq: int = 1) -> DataFrame:
    """Build a DataFrame of raw messages using :func:`make_raw_rows`."""
    return frame(spark, RAW_MESSAGES, make_raw_rows(payloads, first_seq))


def publication(sensor="s1", data="1.0", **fields) -> dict:
    return {
        "type": "publication",
        "uuid": sensor,
        "data": data,
        "gathered_at": "2024-3-4T12:0:0.5Z",
    } | fields


def log(gateway="g1", data="ok", **fields) -> dict:
    return {
        "type": "log",
        "gateway": {"uuid": gateway},
        "data": data,
        "gathered_at": "2024-3-4T12:0:0Z",
    } | fields


def identification(gateway="g1", name="Dam", devices=(), **fields) -> dict:
    gateway_info = {"uuid": gateway, "name": name}
    return {
        "type": "identification",
        "gateway": gateway_info,
        "devices": devices,
        "gathered_at": "2024-3-4T12:0:0",
    } | fields


def device(sensor="s1", driver="temperature", name="Temperatura", **fields) -> dict:
    return {"uuid": sensor, "driver": driver, "name": name} | fields


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_group_limit(spark, limit: int):
    """Temporarily split groups larger than ``limit`` rows and cap broadcast tables at ``limit`` bytes."""
    return session_settings(
        spark, dict.fromkeys((GROUP_LIMIT_SETTING, BROADCAST_LIMIT_SETTING), str(limit))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating floating-point error from different summation orders."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"
