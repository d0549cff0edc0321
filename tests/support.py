"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playledger.feeds import ALL_FEEDS, Feed
from playledger.jobs import JOBS
from playledger.runtime import new_scratch_path
from playledger.sql import load_statement
from playledger.tables import CORE_TABLES, SONG_KEYS, Table

START = datetime(2024, 10, 21)
OPEN_END = datetime(2099, 12, 31)

INPUT_COLUMNS = {
    **{feed.name: feed.columns for feed in ALL_FEEDS},
    **{
        Path(table.extract).stem: table.columns
        for table in (*CORE_TABLES.values(), SONG_KEYS)
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def _arrow_table(columns: Mapping[str, str], rows: list[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema. Missing columns are null."""
    return spark.createDataFrame(_arrow_table(table.columns, rows), table.schema)


def get_physical_plan(rows: DataFrame) -> str:
    """Return a DataFrame's physical plan as formatted text."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with each task's metrics and ``Stage ID``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_dir = Path(urlparse(new_scratch_path(spark, "events")).path)
    log_dir.mkdir(parents=True)
    conf = sc.getConf()
    for feature in "compress", "rolling.enabled":
        conf.set(f"spark.eventLog.{feature}", "false")
    event_logger = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    event_logger.start()
    sc.addSparkListener(event_logger)
    tasks: list[dict] = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(event_logger)
        event_logger.stop()
    for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            tasks.append(event["Task Metrics"] | {"Stage ID": event["Stage ID"]})


@contextmanager
def shuffle_reads(spark: SparkSession) -> Iterator[list[list[int]]]:
    """Yield a list that is populated on exit with shuffle records read per task, by stage."""
    stages: list[list[int]] = []
    with task_metrics(spark) as tasks:
        yield stages
    by_stage = defaultdict(list)
    for task in tasks:
        by_stage[task["Stage ID"]].append(
            task["Shuffle Read Metrics"]["Total Records Read"]
        )
    stages += by_stage.values()


def total_shuffle_writes(tasks: list[dict], unit: str = "Records") -> int:
    """Return the total shuffle ``Records`` or ``Bytes`` written by the given tasks."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


def collect_task_metrics(
    spark: SparkSession, name: str, location: str, **options
) -> list[dict]:
    """Run a job with auto-broadcast disabled to simulate large tables; return its task metrics."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with task_metrics(session) as tasks:
        JOBS[name](session, location, **options).write.format("noop").mode(
            "append"
        ).save()
    return tasks


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of the input table ``name`` to a Parquet file. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(INPUT_COLUMNS[name], rows), path)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``input_dir`` and return its path. Omitted tables are empty."""
    assert tables.keys() <= INPUT_COLUMNS.keys()
    for name in INPUT_COLUMNS:
        write_rows(
            input_dir / f"{name}.parquet" / "0.parquet", name, tables.get(name, [])
        )
    return str(input_dir)


def response(feed: Feed, number: int, entries: list | str | None, **envelope) -> dict:
    """Build a raw response row. ``entries`` is either the feed's array or the raw payload."""
    if isinstance(entries, list):
        entries = json.dumps({feed.array: entries} if feed.array else entries)
    fetched_at = envelope.get("fetched_at", at(hours=number))
    defaults = {"listener_id": 1, "time_range": "short_term", "landed_at": fetched_at}
    row = {"response_id": number, "fetched_at": fetched_at, "payload": entries}
    return row | defaults | envelope


def ids(*values: str | None) -> list[dict | None]:
    """Build JSON objects with the given IDs; ``None`` produces a null element."""
    return [None if value is None else {"id": value} for value in values]


def polled(track_id: str | None, played_at: datetime | str | None) -> dict:
    """Build one entry of a recent-plays response."""
    timestamp = (
        f"{played_at.isoformat()}Z" if isinstance(played_at, datetime) else played_at
    )
    return {"track": {"id": track_id}, "played_at": timestamp}


def play(listener_id: int, track_id: str | None, played_at: datetime) -> dict:
    """Build a play log row."""
    return {"listener_id": listener_id, "track_id": track_id, "played_at": played_at}


def ranking(
    track_id: str, rank: int, valid_from: datetime, valid_to=OPEN_END, **extra
) -> dict:
    """Build a ranking history row, marked current if ``valid_to`` is ``OPEN_END``."""
    row = {
        "track_id": track_id,
        "rank": rank,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }
    defaults = {
        "listener_id": 1,
        "time_range": "short_term",
        "is_current": valid_to == OPEN_END,
    }
    return row | defaults | extra


def connect(location: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables at ``location`` registered as views."""
    conn = duckdb.connect()
    for name in INPUT_COLUMNS:
        path = Path(location, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(files)).create_view(name)
    return conn


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as tuples in a deterministic order."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    values = (column.to_pylist() for column in table.columns)
    return sorted(zip(*values, strict=True), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    sorted_rows = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for left, right in zip(*sorted_rows, strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(result_df: DataFrame, name: str, location: str) -> None:
    """Assert that ``result_df`` has the schema and rows DuckDB returns for statement ``name``."""
    with connect(location) as conn:
        expected = conn.sql(load_statement(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(rows_of(result_df), expected.fetchall())
