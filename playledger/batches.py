"""Helpers for running vectorized functions over Arrow batches on executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.runtime import new_scratch_path
from playledger.sources.files import Folder

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]

# Small output batches are concatenated to amortize the fixed per-batch transfer cost.
_RESULT_BYTES = 1 << 20
_BATCH_OVERHEAD_BYTES = 1024

_LIBRARY = Path(__file__).resolve().parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition.

    ``func`` yields dicts mapping column names to arrays or lists. Omitted columns are null.
    """
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for columns in func(batch for batch in batches if batch.num_rows):
            buffer.append(_to_record_batch(columns, arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + _BATCH_OVERHEAD_BYTES
            if buffered_bytes >= _RESULT_BYTES:
                yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    dfs: Sequence[DataFrame],
    key: str | list[str],
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group of one or two DataFrames, one Arrow table per input."""
    _ship_library(dfs[0].sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            (_to_record_batch(columns, arrow_schema) for columns in func(*tables)),
            arrow_schema,
        )

    grouped, *others = (df.groupBy(key) for df in dfs)
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: process_group(left, right), spark_schema
        )
    return grouped.applyInArrow(lambda table: process_group(table), spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type)
        for field in schema
        if field.name not in columns
    }
    return pa.RecordBatch.from_pydict(columns | null_columns, schema=schema)


def _ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to executors via shared storage, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in sorted(_LIBRARY.rglob("*.py")):
                zip_file.write(module, module.relative_to(_LIBRARY.parent))
        folder = Folder(spark, new_scratch_path(spark, "library"))
        archive_name = f"{_LIBRARY.name}-{uuid.uuid4().hex}.zip"
        folder.create_bytes(archive_name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
        _shipped_contexts.add(spark.sparkContext)
