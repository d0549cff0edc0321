"""Sources for landed responses: JSON Lines folders, an imported raw table, or Parquet files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.feeds import ALL_FEEDS, TOP_LIST_FEED, Feed
from playledger.functions.times import truncate_to_day
from playledger.operators.keys import union_by_name
from playledger.sources.files import Folder
from playledger.tables import Table, to_ddl

RAW_TABLE = "raw_responses"
IMPORT_CHECKPOINT_FOLDER = "_import"

_RAW_PARTITION_COLUMNS = {"fits": "boolean", "feed": "string", "landed_date": "date"}

# The top-list feed's columns are a superset of every other feed's columns.
_IMPORTED_LINES_TABLE = Table(
    "landing",
    RAW_TABLE,
    {
        **TOP_LIST_FEED.columns,
        "file": "string",
        "misfit": "string",
        **_RAW_PARTITION_COLUMNS,
    },
    key=(),
)

# By default, a stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Gzip files are not splittable (one task reads each), so keep landed files small.
_RAW_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 20_000}

# Repartition a feed with few files if its size is above the minimum but under one split per core.
_MIN_REPARTITION_BYTES = 768 * 1024
_SPLIT_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class ParquetFeed:
    """A feed stored as a Parquet file or a folder of Parquet files."""

    spark: SparkSession
    feed: Feed
    path: str

    may_misfit = False
    streams_subfolders = True

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the responses, including duplicates.

        ``files`` restricts the read to the given paths, taken from a stream's ``file`` column.
        """
        if files is None:
            df = self._load(self.spark.read)
        else:
            escaped_paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
            ]
            df = self._declare(self.spark.read).load(escaped_paths)
        return df.where(self._misfit().isNull()).select(*self.feed.columns)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream new files, adding ``feed``, ``file`` and ``misfit`` (null for valid rows)."""
        options = {
            "maxFileAge": _MAX_FILE_AGE,
            "recursiveFileLookup": self.streams_subfolders,
        }
        reader = self.spark.readStream.options(**options)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._load(reader).select(
            *self.feed.columns,
            F.lit(self.feed.name).alias("feed"),
            F.col("_metadata.file_path").alias("file"),
            self._misfit().alias("misfit"),
        )

    def _declare(self, reader):
        return reader.format("parquet").schema(to_ddl(self.feed.columns))

    def _load(self, reader) -> DataFrame:
        # A glob pattern lets a stream's path match a single file or one that does not exist yet.
        folder, _, name = self.path.rpartition("/")
        return self._declare(reader).load(f"{folder}/{{{name}}}")

    def _misfit(self) -> Column:
        return F.lit(None).cast("string")


class LandingFolder(ParquetFeed):
    """A feed stored as a folder of JSON Lines files, with one response per line.

    A line is malformed if it is invalid JSON, has a type mismatch or lacks a required column.
    """

    may_misfit = True

    def add(self, responses: DataFrame) -> None:
        """Append responses to the landing folder as new compressed files."""
        # Spark's default timestamp format truncates to milliseconds.
        timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        writer = responses.select(*self.feed.columns).write.options(
            **timestamp_options, **_RAW_WRITE_OPTIONS
        )
        writer.mode("append").json(self.path)

    def _declare(self, reader):
        reader = reader.format("json").schema(
            to_ddl({**self.feed.columns, "misfit": "string"})
        )
        return reader.options(
            columnNameOfCorruptRecord="misfit", recursiveFileLookup=True
        )

    def _misfit(self) -> Column:
        is_incomplete = reduce(
            or_, (F.col(name).isNull() for name in self.feed.envelope)
        )
        return F.coalesce(
            "misfit", F.when(is_incomplete, F.to_json(F.struct(*self.feed.columns)))
        )


class ImportedFeed(ParquetFeed):
    """A feed's partitions of the raw table, whose files are listed in the sink's metadata log."""

    streams_subfolders = False

    def _load(self, reader) -> DataFrame:
        lines = reader.schema(_IMPORTED_LINES_TABLE.schema).parquet(self.path)
        return lines.where(F.col("fits") & (F.col("feed") == self.feed.name))


def needs_repartition(responses: DataFrame) -> bool:
    """Return whether freshly read responses would use few enough cores to justify a shuffle.

    Payloads compress about 10x and are costly to parse. The size comes from Spark's file listing.
    """
    scan = responses._jdf.queryExecution().analyzed().collectLeaves().head()
    size_bytes = int(str(scan.stats().sizeInBytes()))
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return (
        _MIN_REPARTITION_BYTES < size_bytes < cores * _SPLIT_BYTES
        and 2 * len(responses.inputFiles()) <= cores
    )


def import_landing_folders(
    spark: SparkSession, landing_path: str, target: str
) -> DataFrame:
    """Incrementally import new files into the raw table under ``target`` and return all responses.

    ``landing_path`` has one folder per feed. The table is partitioned by feed and landing date, and
    ``target`` can be passed to any job as the feed location. Lines that do not match their schema
    are quarantined. Imports are atomic, and an interrupted import is resumed by the next run.
    """
    folder = Folder(spark, landing_path)
    if not any(folder.has(feed.name) for feed in ALL_FEEDS):
        raise FileNotFoundError(f"no feed has a folder in {landing_path}")
    sources = (
        LandingFolder(spark, feed, f"{folder.path}/{feed.name}") for feed in ALL_FEEDS
    )
    lines = union_by_name(source.stream() for source in sources).withColumns(
        {
            "fits": F.col("misfit").isNull(),
            "landed_date": truncate_to_day(F.col("landed_at")),
        }
    )
    writer = lines.writeStream.partitionBy(*_RAW_PARTITION_COLUMNS).trigger(
        availableNow=True
    )
    options = {
        "checkpointLocation": f"{target}/{IMPORT_CHECKPOINT_FOLDER}",
        "compression": "zstd",
    }
    writer.start(f"{target}/{RAW_TABLE}", "parquet", **options).awaitTermination()
    return read_raw_responses(spark, target)


def read_raw_responses(spark: SparkSession, target: str) -> DataFrame:
    """Read the imported responses of all feeds, with their ``feed`` and ``landed_date``."""
    return (
        _read_imported_lines(spark, target).where("fits").drop("fits", "file", "misfit")
    )


def read_malformed_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the ``feed``, ``file`` and ``line`` of each record quarantined during import."""
    lines = _read_imported_lines(spark, target).where("NOT fits")
    return lines.select("feed", "file", F.col("misfit").alias("line"))


def _read_imported_lines(spark: SparkSession, target: str) -> DataFrame:
    table_exists = Folder(spark, target).has(RAW_TABLE)
    return _IMPORTED_LINES_TABLE.scan(
        spark, [f"{target}/{RAW_TABLE}"] if table_exists else []
    )
