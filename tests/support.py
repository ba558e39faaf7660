"""Helpers for building input tables and comparing results."""

import json
import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwheel.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(minutes=minutes, microseconds=micros)


def line(
    item_id: str | None = "item_1",
    quantity: int | None = 1,
    line_total: float | None = 5.0,
) -> dict:
    return {"item_id": item_id, "quantity": quantity, "line_total": line_total}


def order(**overrides) -> dict:
    """Build a synthetic accepted order with optional field overrides."""
    line_items = overrides.get("items_parsed", [line()])
    row = {
        "event_id": uuid.uuid4().hex,
        "event_time": at(),
        "order_id": uuid.uuid4().hex,
        "user_id": "u",
        "city": "A",
    }
    row |= {
        "zone": "north",
        "items_parsed": line_items,
        "item_count": len(line_items),
        "order_amount": 5,
    }
    return (
        row
        | {"payment_method": "CASH", "ingest_time": overrides.get("event_time") or at()}
        | overrides
    )


def make_packing_event(
    order_id: str | None,
    event_time: datetime | None,
    status: str = "PACKED",
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "event_time": event_time,
        "ingestion_time": at(),
        "processing_status": status,
    } | overrides


def make_delivery_event(
    order_id: str | None,
    event_time: datetime | None,
    status: str = "DELIVERED",
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "event_time": event_time,
        "ingestion_time": at(),
        "delivery_status": status,
    } | overrides


def make_message(offset: int, **overrides) -> dict:
    """Build a synthetic message for a valid order with optional payload overrides."""
    payload = {
        "event_id": f"e{offset}",
        "event_time": "2025-03-01T00:00:00Z",
        "order_id": f"o{offset}",
        "city": "A",
    }
    payload |= {
        "items": [line()],
        "item_count": 1,
        "order_amount": 5,
        "payment_method": "CASH",
    } | overrides
    return {"msg_offset": offset, "arrived_at": at(), "value": json.dumps(payload)}


class DataFolder:
    """A test data directory. Every table starts empty, and each ``add`` call appends a new file per given table."""

    def __init__(self, path: Path):
        self.path = str(path)
        self.add(**dict.fromkeys(TABLE_SCHEMAS, ()))

    def add(self, **tables: list[dict] | pa.Table) -> str:
        for name, records in tables.items():
            if not isinstance(records, pa.Table):
                records = pa.Table.from_pylist(
                    list(records),
                    to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name])),
                )
            table_dir = Path(self.path, f"{name}.parquet")
            file_name = f"{uuid.uuid4().hex}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(records, table_dir / f".{file_name}")
            (table_dir / f".{file_name}").rename(table_dir / file_name)
        return self.path


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as a sorted list of tuples, or of scalars for a single column."""
    row_tuples = [
        tuple(row.values()) for row in rows(df.select(*columns) if columns else df)
    ]
    return sorted(
        (row[0] if len(row) == 1 else row for row in row_tuples), key=_sort_key
    )


def sql_table(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, data_dir: str) -> list[dict]:
    return sql_table(sql, data_dir).to_pylist()


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, open_columns: tuple[str, ...] = ()
) -> None:
    """Assert that the DataFrame, excluding ``open_columns``, has the same columns and rows as the SQL result."""
    expected = sql_table(sql, data_dir)
    actual_df = df.drop(*open_columns)
    assert set(open_columns) <= set(df.columns)
    assert actual_df.columns == expected.column_names
    assert_same_rows(rows(actual_df), expected.to_pylist())


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return True, [_sort_key(element) for element in value]
    return value is not None, (
        float(f"{value:.9g}") if isinstance(value, float) else value
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
