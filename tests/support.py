"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feedworks import session
from feedworks.plans import sql

LOWERED_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    session.SKEWED_KEY_ROWS: 3,
    session.FINAL_GRAPH_EDGES: 3,
    session.CELL_CAPACITY: 2,
}

START = datetime(2024, 3, 4, tzinfo=UTC)
TIMESTAMP = pa.timestamp("us", "UTC")
ENVELOPE_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int64(),
        "topic": pa.string(),
        "msg_time": TIMESTAMP,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    }
)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START`` plus the given duration."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def encode_value(value: object) -> bytes | None:
    if value is None or isinstance(value, bytes):
        return value
    return (
        value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    ).encode()


def message(
    offset: int,
    value: object,
    timestamp: datetime = START,
    key: object = None,
    partition: int = 0,
) -> dict:
    """Build a message envelope. Non-null values other than strings and bytes are serialized as JSON."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "test",
        "msg_time": timestamp,
        "msg_key": encode_value(key),
        "msg_value": encode_value(value),
    }


def make_case_report(
    location: object = "Alda", event: datetime = START, **overrides: object
) -> dict:
    """Build a valid case report, with optional field overrides."""
    location_fields = {
        "location": location,
        "country_code": "aa",
        "latitude": 10.0,
        "longitude": 20.0,
    }
    return {
        **location_fields,
        "confirmed": 5,
        "dead": 1,
        "velocity_confirmed": 6,
        "eventTimeLong": to_epoch_millis(event),
        **overrides,
    }


def send(topic_folder: Path, messages: Iterable[dict] | pa.Table) -> None:
    """Append messages to a folder-backed topic as one Parquet file."""
    table = (
        messages
        if isinstance(messages, pa.Table)
        else pa.Table.from_pylist(list(messages), ENVELOPE_SCHEMA)
    )
    topic_folder.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(topic_folder.iterdir())):04d}.parquet"
    pq.write_table(table, topic_folder / f".{file_name}")
    (topic_folder / f".{file_name}").rename(topic_folder / file_name)


def write_files(folder: Path, files: Mapping[str, object]) -> str:
    """Write files under a folder and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(encode_value(content))
    return str(folder)


def query_snapshot(snapshot: Path, query: str) -> pa.Table:
    """Run a DuckDB query with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for path in snapshot.glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection.sql(query).to_arrow_table()


def run_plan_sql(snapshot: Path, plan_name: str) -> pa.Table:
    return query_snapshot(snapshot, sql.load_plan_sql(plan_name))


def query_shared_relations(snapshot: Path, query: str) -> list[dict]:
    return query_snapshot(snapshot, sql.prepend_shared_ctes(query)).to_pylist()


def rows(result: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(TIMESTAMP) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return to_row_multiset(*zip(*[column.to_pylist() for column in columns]))


def to_row_multiset(*records: tuple) -> Counter:
    """Build a multiset to compare with :func:`rows`. Doubles compare to 12 significant digits, and NaN equals NaN."""
    return Counter(
        tuple(
            f"{value + 0:.12g}" if isinstance(value, float) else value for value in row
        )
        for row in records
    )


def assert_results_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type.id) for field in actual_table.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    actual_rows = rows(actual_table)
    expected_rows = rows(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
