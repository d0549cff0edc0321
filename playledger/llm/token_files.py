"""Store a corpus on disk as Huffman-coded token ids, ordered by ``doc_id``.

A token directory contains three Parquet tables, so it can be stored on any Hadoop file system:

``code``
    ``id``, ``count`` and code ``length`` of every id in the corpus. The lengths define the code.
``frames``
    Consecutive whole documents, a few megabytes of text per frame. Each frame has its partition id
    (``part``), its token offset in that partition (``before``), its ``doc_ids`` and their
    ``lengths``, the encoded ``stream``, and ``checkpoints``: the bit offset of each block of
    ``block_ids`` tokens.
``parts``
    The global token offset of each partition. Written last, it marks the directory as complete.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.batches import Batches, Columns, map_batches
from playledger.functions.constants import typed_literal
from playledger.llm.documents import document_key, select_id_and_text
from playledger.llm.huffman import CanonicalCode, limited_code_lengths
from playledger.llm.ragged import Ragged, lengths_to_offsets
from playledger.llm.slicing import bounded_slices
from playledger.llm.tokenizing import ID_TYPE, TextEncoder
from playledger.runtime import get_max_partitions, materialize

_CODE_SCHEMA = "id long, count long, length int"
_PART_SCHEMA = "part int, start long"
_INDEX_SCHEMA = (
    "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_FRAME_SCHEMA = (
    f"{_INDEX_SCHEMA}, block_ids int, checkpoints array<long>, stream binary"
)

# Frames are large, so the Parquet writer must not buffer hundreds of them in one row group.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    max_code_bits: int = 20,
    tokens_per_block: int = 512,
) -> None:
    """Tokenize all documents and write them to the new directory ``path``.

    A single Huffman code is built from the token counts of the whole corpus. Every row is written,
    including duplicates. Null document ids sort last, and rows with the same id are ordered by a
    hash of their text. A null or empty text is encoded as just the end token.
    """
    spark = documents.sparkSession
    staged_frames = materialize(_stage_frames(documents, encoder))
    # Safe to collect: there is at most one row per vocabulary entry.
    token_counts = (
        staged_frames.select(F.inline("counts")).groupBy("id").sum("count").collect()
    )
    ids, counts = np.array(sorted(token_counts), np.int64).reshape(-1, 2).T
    lengths = limited_code_lengths(counts, max_code_bits)
    _write_small_table(
        spark,
        f"{path}/code",
        _CODE_SCHEMA,
        zip(ids.tolist(), counts.tolist(), lengths.tolist()),
    )
    code = spark.sparkContext.broadcast(CanonicalCode(ids, lengths))

    def encode_frames(batches: Batches) -> Iterator[Columns]:
        for frame in _iter_frames(batches):
            tokens = _decompress_ids(frame.pop("squeezed"), frame["n_tokens"])
            frame["stream"], frame["checkpoints"] = code.value.encode(
                tokens, tokens_per_block
            )
            yield {name: [value] for name, value in frame.items()} | {
                "block_ids": [tokens_per_block]
            }

    frames = map_batches(staged_frames.drop("counts"), encode_frames, _FRAME_SCHEMA)
    frames.write.options(**_FRAME_WRITE_OPTIONS).parquet(f"{path}/frames")

    part_sizes = sorted(
        _read_frames(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    part_offsets = accumulate((size for _, size in part_sizes), initial=0)
    _write_small_table(
        spark,
        f"{path}/parts",
        _PART_SCHEMA,
        zip((part for part, _ in part_sizes), part_offsets),
    )


def _stage_frames(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Tokenize documents into intermediate frames with per-token ``counts``.

    Token ids are kept compressed in the ``squeezed`` column until the Huffman code is built.
    """

    def tokenize(batches: Batches) -> Iterator[Columns]:
        token_offset = 0
        for batch in bounded_slices(batches):
            tokens = encoder.encode(batch["text"])
            counts = np.bincount(tokens.values)
            distinct_ids = np.flatnonzero(counts)
            token_counts = pa.StructArray.from_arrays(
                [distinct_ids, counts[distinct_ids]], ["id", "count"]
            )
            yield {
                "part": batch["part"][:1],
                "before": [token_offset],
                "n_tokens": [len(tokens.values)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [tokens.lengths],
                "counts": pa.ListArray.from_arrays(
                    [0, len(distinct_ids)], token_counts
                ),
                "squeezed": [_compress_ids(tokens.values)],
            }
            token_offset += len(tokens.values)

    # Break ties by input partition id so that a heavily duplicated row can span several partitions.
    sorted_documents = (
        select_id_and_text(documents)
        .withColumns({"key": document_key(), "origin": F.spark_partition_id()})
        .repartitionByRange(get_max_partitions(documents.sparkSession), "key", "origin")
        .sortWithinPartitions("key")
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    schema = (
        f"{_INDEX_SCHEMA}, counts array<struct<id: long, count: long>>, squeezed binary"
    )
    return map_batches(sorted_documents, tokenize, schema)


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress ids quickly with zstd, splitting them into byte planes for a better ratio."""
    return pa.compress(
        ids.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_ids(compressed: bytes, num_tokens: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 4 * num_tokens, "zstd"), np.uint8
    )
    return np.stack(byte_planes.reshape(4, -1), axis=1).ravel().view(ID_TYPE)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` token offset, ``n_tokens`` and packed ``ids``."""
    code = _read_code(spark, path)

    def decode_documents(batches: Batches) -> Iterator[Columns]:
        for frame in _iter_frames(batches):
            offsets = lengths_to_offsets(frame["lengths"])
            ids = _decode_span(code.value, frame, 0, frame["n_tokens"])
            yield {
                "doc_id": frame["doc_ids"],
                "start": frame["start"] + offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids": Ragged(ids, offsets).to_binary(),
            }

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_frames_with_offsets(spark, path), decode_documents, schema)


def read_token_span(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens in ``[start, end)`` as chunks with a ``start`` offset and packed ``ids``.

    Overlapping frames are located from the small metadata columns alone, so the scan of the streams
    skips all other row groups. Within those frames, only the overlapping blocks are decoded.
    """
    code = _read_code(spark, path)

    def decode_chunks(batches: Batches) -> Iterator[Columns]:
        for frame in _iter_frames(batches):
            local_start = max(start - frame["start"], 0)
            local_end = min(end - frame["start"], frame["n_tokens"])
            ids = _decode_span(code.value, frame, local_start, local_end)
            yield {"start": [frame["start"] + local_start], "ids": [ids.tobytes()]}

    frame_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(frame_end, F.lit(end))
    frames = (
        _read_frames_with_offsets(spark, path)
        .where(overlaps)
        .drop("doc_ids", "lengths")
    )
    return map_batches(
        frames.where(_frame_range_predicate(frames)),
        decode_chunks,
        "start long, ids binary",
    )


def _frame_range_predicate(frames: DataFrame) -> Column:
    """Build a pushdown predicate covering the range from the first to the last of ``frames``."""
    part, offset = F.col("part"), F.col("before")
    first, last = frames.agg(
        F.min(F.struct(part, offset)), F.max(F.struct(part, offset))
    ).first()
    if first is None:
        return F.lit(False)
    return (
        part.between(first.part, last.part)
        & ((part > first.part) | (offset >= first.before))
        & ((part < last.part) | (offset <= last.before))
    )


def _decode_span(code: CanonicalCode, frame: dict, start: int, end: int) -> np.ndarray:
    block_size = frame["block_ids"]
    checkpoints = frame["checkpoints"][
        start // block_size : (end - 1) // block_size + 1
    ]
    return code.decode(frame["stream"], checkpoints, block_size)[start % block_size :][
        : end - start
    ]


def _iter_frames(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_FRAME_SCHEMA).parquet(f"{path}/frames")


def _read_frames_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the frames and add each one's global token offset as ``start``.

    ``parts`` has one row per write task, so it is small enough to broadcast.
    """
    parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    joined = _read_frames(spark, path).join(F.broadcast(parts), "part")
    return joined.withColumn("start", F.col("start") + F.col("before"))


def _read_code(spark: SparkSession, path: str) -> Broadcast:
    entries = (
        spark.read.schema(_CODE_SCHEMA)
        .parquet(f"{path}/code")
        .select("id", "length")
        .collect()
    )
    ids, lengths = np.array(entries, np.int64).reshape(-1, 2).T
    return spark.sparkContext.broadcast(CanonicalCode(ids, lengths))


def _write_small_table(
    spark: SparkSession, path: str, schema: str, rows: Iterator[tuple]
) -> None:
    column_names = [field.split()[0] for field in schema.split(", ")]
    records = typed_literal(
        [dict(zip(column_names, row)) for row in rows], f"array<struct<{schema}>>"
    )
    spark.range(1, numPartitions=1).select(F.inline(records)).write.parquet(path)
