"""Shuffle whole arrays between the numbered blocks of a computation.

A *message* is a row with a destination ``block`` and a payload of compressed ``arrays``. It is much
smaller and faster to shuffle than one row per element.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playledger.batches import Columns, map_groups

BLOCK_MESSAGE_SCHEMA = "block int, arrays array<binary>"

BlockPayloads = Iterator[list[np.ndarray]]


def pack_message(block: int, *arrays: np.ndarray) -> Columns:
    """Serialize arrays into one ``BLOCK_MESSAGE_SCHEMA`` row. The arrays are flattened."""
    return {
        "block": [int(block)],
        "arrays": [[_serialize_array(values) for values in arrays]],
    }


def partition_by_block(messages: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition to one partition per block. If cached, the result is never shuffled again."""
    return messages.repartitionById(num_blocks, "block")


def map_blocks(
    func: Callable[..., Iterable[Columns]],
    *messages: DataFrame,
    schema: str = BLOCK_MESSAGE_SCHEMA
) -> DataFrame:
    """Apply ``func`` to each block's ``BlockPayloads`` from one or two message DataFrames."""
    return map_groups(
        messages, "block", lambda *tables: func(*map(_unpack_messages, tables)), schema
    )


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label with its indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts)[1:], strict=True)


def _serialize_array(values: np.ndarray) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"values": values.ravel()}),
        sink,
        compression="zstd",
        column_encoding="BYTE_STREAM_SPLIT",
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _unpack_messages(messages: pa.Table) -> BlockPayloads:
    for arrays in messages["arrays"]:
        files = (
            pq.ParquetFile(pa.BufferReader(packed.as_buffer())) for packed in arrays
        )
        yield [file.read(use_threads=False)["values"].to_numpy() for file in files]
