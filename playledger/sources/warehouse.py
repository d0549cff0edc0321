"""Parquet tables with atomic commits.

Plain Parquet has no transactions, but a ranking merge must close and open rows atomically. Each
write therefore goes to a new folder and becomes visible only when a versioned manifest lists it.
A failed run leaves orphaned folders that readers ignore. Nothing is overwritten or deleted, so
DataFrames read before a commit remain valid after it.

Only one Spark application may write to a warehouse at a time. Its jobs and streams may run
concurrently as long as they load different tables.
"""

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.runtime import run_in_parallel
from playledger.sources.files import Folder
from playledger.sources.metastore import DECLARED_TABLES, VIEWS_LOCK, update_table_views
from playledger.tables import Table

MANIFESTS_FOLDER = "_manifests"
PARTITION_COLUMN = "part"

# Placeholder partition name for external files, which may contain rows from any partition.
MIXED_PARTITION = "mixed"

# Number of salt buckets per partition when a change sets ``spread_by``.
WRITE_PARALLELISM = 16

PartitionLayout = dict[str, list[str]]

_COMMIT_LOCK = threading.Lock()

_log = logging.getLogger(__name__)


class WriteConflictError(RuntimeError):
    """A concurrent job modified the same partition. Reopen the warehouse and retry the load."""


@dataclass(frozen=True)
class TableChange:
    """Rows to add to a table, and the partitions they replace (``None`` for all of them).

    ``kept`` holds the unchanged rows of those partitions, which are copied without a shuffle.
    ``is_clustered`` skips the shuffle for new rows too, when each task covers few partitions.
    ``spread_by`` names the column used to salt skewed partitions across tasks.
    """

    table: Table
    rows: DataFrame
    replaces: Collection[str] | None
    kept: DataFrame | None = None
    is_clustered: bool = False
    spread_by: str | None = None


def append(table: Table, df: DataFrame, spread_by: str | None = None) -> TableChange:
    """Return a change that appends ``df`` to the table."""
    return TableChange(table, df, replaces=(), spread_by=spread_by)


def replace(
    table: Table, df: DataFrame, partitions: Collection[str] | None = None
) -> TableChange:
    """Return a change that overwrites ``partitions``, or the whole table, with ``df``."""
    return TableChange(table, df, replaces=partitions)


def collect_partitions(table: Table, df: DataFrame) -> list[str]:
    """Collect the partitions in ``df``. The count is bounded by date range, not data volume."""
    return [row[0] for row in df.select(table.partition).distinct().collect()]


class Warehouse:
    """A snapshot of the tables under ``root``, as of this instance's creation or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._manifest = self._newest_manifest()

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists in the manifest, even if it is empty."""
        return table.qualified_name in self._manifest["tables"]

    def layout(self, table: Table) -> PartitionLayout:
        """Return the folders of ``table``, keyed by partition."""
        return self._manifest["tables"].get(table.qualified_name, {})

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read ``table``, optionally pruned to the given partitions."""
        layout = self.layout(table)
        selected = (
            layout
            if partitions is None
            else layout.keys() & {*partitions, MIXED_PARTITION}
        )
        df = table.scan(
            self.spark, [path for partition in selected for path in layout[partition]]
        )
        if partitions is not None and MIXED_PARTITION in layout:
            return df.where(table.partition.isin(list(partitions)))
        return df

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        predicate: Column,
        df: DataFrame,
    ) -> TableChange:
        """Return a change replacing rows in ``partitions`` that match ``predicate`` with ``df``."""
        return TableChange(
            table, df, partitions, kept=self.read(table, partitions).where(~predicate)
        )

    def appended_since(self, baseline: "Warehouse", table: Table) -> DataFrame:
        """Return the rows written to ``table`` since ``baseline``, scanning only the new files."""
        current, previous = (
            set(chain(*snapshot.layout(table).values()))
            for snapshot in (self, baseline)
        )
        return table.scan(self.spark, current - previous)

    def last_batch(self, stream_id: str) -> int:
        """Return the id of the stream's last committed micro-batch, or -1 if there is none."""
        return self._manifest["batches"].get(stream_id, -1)

    def adopt(self, layouts: Mapping[Table, PartitionLayout]) -> None:
        """Register existing Parquet data as new tables, without copying or modifying it."""
        for table in layouts:
            if self.holds(table):
                raise ValueError(f"{table.qualified_name} already exists")
        self._publish(layouts, {})

    def commit(
        self, *changes: TableChange, batches: Mapping[str, int] | None = None
    ) -> None:
        """Write and atomically publish changes. Multiple changes to one table must all be appends.

        ``batches`` maps stream ids to source micro-batch ids, recorded in the same commit.
        """
        by_table: dict[Table, TableChange] = {}
        for change in changes:
            if other := by_table.get(change.table):
                if change.replaces != () or other.replaces != ():
                    raise ValueError("a commit takes one change per table")
                change = append(
                    change.table, other.rows.unionByName(change.rows), change.spread_by
                )
            by_table[change.table] = change
        layouts = run_in_parallel(self.spark, self._write, by_table.values())
        self._publish(dict(zip(by_table, layouts, strict=True)), batches or {})

    def declare(self) -> None:
        """Register the tables as SQL views, such as ``source.dim_track``, refreshed on commit."""
        self._publish({}, {}, declared=True)
        self._point_views(take_over=True)

    def _point_views(self, take_over: bool) -> None:
        with VIEWS_LOCK:
            latest = Warehouse(self.spark, self.root)
            folders = {
                table: chain(*latest.layout(table).values())
                for table in DECLARED_TABLES
            }
            update_table_views(self.spark, self.root, folders, take_over)

    def _write(self, change: TableChange) -> PartitionLayout:
        """Write a change to a new folder and return the table's resulting layout."""
        table = change.table
        current_layout = self.layout(change.table)
        df = table.conform(change.rows)
        replaced = set(current_layout if change.replaces is None else change.replaces)
        if change.replaces and MIXED_PARTITION in current_layout:
            # Partitions can't be dropped from mixed files, so rewrite the remaining rows once.
            mixed_df = table.scan(self.spark, current_layout[MIXED_PARTITION])
            df = df.unionByName(mixed_df.where(~table.partition.isin(replaced)))
            replaced.add(MIXED_PARTITION)

        folder = f"{table.namespace}/{table.name}/{uuid.uuid4().hex}"
        df = df.withColumn(PARTITION_COLUMN, table.partition)
        if table.partitioned_by.is_fine:
            # Rebalance to avoid one small file per task per partition. Large partitions are split.
            if change.spread_by:
                salted_df = df.withColumn(
                    "_lane", F.pmod(F.hash(change.spread_by), WRITE_PARALLELISM)
                )
                df = salted_df.hint("rebalance", PARTITION_COLUMN, "_lane").drop(
                    "_lane"
                )
            elif not change.is_clustered:
                df = df.hint("rebalance", PARTITION_COLUMN)
            # Sorting enables Parquet page skipping when filtering on a few listeners.
            df = df.sortWithinPartitions(PARTITION_COLUMN, *table.key[:1])
        if change.kept is not None:
            unchanged_df = table.conform(change.kept)
            df = df.union(unchanged_df.withColumn(PARTITION_COLUMN, table.partition))
        df.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}", compression="zstd"
        )

        layout = {
            name: paths
            for name, paths in current_layout.items()
            if name not in replaced
        }
        for name in self._folder.names_in(folder):
            column, _, partition = name.partition("=")
            if column == PARTITION_COLUMN:
                layout[partition] = [
                    *layout.get(partition, []),
                    f"{self.root}/{folder}/{name}",
                ]
        return layout

    def _publish(
        self,
        layouts: Mapping[Table, PartitionLayout],
        batches: Mapping[str, int],
        **flags: bool,
    ) -> None:
        with _COMMIT_LOCK:
            manifest = self._newest_manifest() | flags
            for table, ours in layouts.items():
                theirs = manifest["tables"].get(table.qualified_name, {})
                merged = _merge_layouts(table, self.layout(table), ours, theirs)
                manifest["tables"][table.qualified_name] = merged
            manifest["batches"].update(batches)
            manifest["version"] += 1
            name = _manifest_name(manifest["version"])
            self._folder.create_text(name, json.dumps(manifest, indent=1))
            self._manifest = manifest
        table_names = ", ".join(table.qualified_name for table in layouts)
        _log.info(
            "%s is at version %d, with %s", self.root, manifest["version"], table_names
        )
        if manifest.get("declared"):
            self._point_views(take_over=False)

    def _newest_manifest(self) -> dict:
        # Versions are contiguous, so exponential search finds the latest in O(log n) probes.
        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_name(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest == 0:
            return {"version": 0, "tables": {}, "batches": {}}
        return json.loads(self._folder.read_text(_manifest_name(latest)))


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS_FOLDER}/{version:012d}.json"


def _merge_layouts(
    table: Table, base: PartitionLayout, ours: PartitionLayout, theirs: PartitionLayout
) -> PartitionLayout:
    """Three-way merge two layouts against ``base``, raising if both changed the same partition."""
    merged = dict(theirs)
    for partition in base.keys() | ours.keys():
        if ours.get(partition) == base.get(partition):
            continue
        if theirs.get(partition) != base.get(partition):
            raise WriteConflictError(
                f"{table.qualified_name} ({partition}) changed during the load"
            )
        merged[partition] = ours.get(partition, [])
    return {partition: paths for partition, paths in merged.items() if paths}
