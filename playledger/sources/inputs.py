"""Read a job's input tables and feeds from a location, always with explicit schemas."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.feeds import TOP_LIST_FEED, Feed
from playledger.operators.balance import colocate
from playledger.operators.flatten import (
    flatten,
    deduplicate_responses,
    parse,
    filter_readable,
)
from playledger.operators.keys import union_by_name
from playledger.sources.files import Folder
from playledger.sources.landing import (
    RAW_TABLE,
    ParquetFeed,
    ImportedFeed,
    LandingFolder,
    needs_repartition,
)
from playledger.sources.warehouse import (
    MANIFESTS_FOLDER,
    MIXED_PARTITION,
    PartitionLayout,
    Warehouse,
)
from playledger.tables import (
    LIST_KEY,
    PLAYS,
    RANKINGS,
    SONG_KEYS,
    UNTRACKED_PLAYS,
    Table,
)

# The names of the twelve pitch classes, from key 0 to key 11.
PITCH_CLASSES = ("C", "C#", "D", "D#", "E", "F", "F#", "G", "G#", "A", "A#", "B")


class Inputs:
    """Reader for a location: one folder, or a comma-separated list of folders searched in order.

    Tables are read from the location's warehouse if it has one, otherwise from Parquet extracts
    such as ``stored_plays.parquet``. Feeds are read from an imported raw table, Parquet tables such
    as ``play_responses.parquet``, or JSON Lines landing folders such as ``play_responses``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folders = [Folder(spark, path) for path in str(location).split(",")]
        warehouse_roots = [
            folder.path for folder in self._folders if folder.has(MANIFESTS_FOLDER)
        ]
        self._warehouse = (
            Warehouse(spark, warehouse_roots[0]) if warehouse_roots else None
        )

    def table(self, table: Table) -> DataFrame:
        if self._warehouse:
            return self._warehouse.read(table)
        folder, name = self._find(table.extract)
        return table.scan(self.spark, [f"{folder.path}/{name}"])

    def layout(self, table: Table) -> PartitionLayout:
        """Return the file layout of ``table`` for a warehouse to register; empty if it has none."""
        if self._warehouse:
            return self._warehouse.layout(table)
        for folder in self._folders:
            if table.extract and folder.has(table.extract):
                return {MIXED_PARTITION: [f"{folder.path}/{table.extract}"]}
        return {}

    def track_plays(self) -> DataFrame:
        """Return the play log, excluding plays of local files, which have no track ID."""
        return self.table(PLAYS).where(F.col("track_id").isNotNull())

    def all_plays(self) -> DataFrame:
        """Return the play log, including the untracked plays that compaction moved out of it."""
        plays = self.table(PLAYS)
        return (
            union_by_name([plays, self.table(UNTRACKED_PLAYS)])
            if self._warehouse
            else plays
        )

    def current_rankings(self) -> DataFrame:
        """Return the current rows of the ranking history."""
        return self.table(RANKINGS).where("is_current")

    def song_keys(self) -> DataFrame:
        """Return the location's musical key labels, defaulting to the standard pitch classes."""
        if self.layout(SONG_KEYS):
            return self.table(SONG_KEYS)
        return SONG_KEYS.literal(self.spark, list(enumerate(PITCH_CLASSES)))

    def files(self, feed: Feed) -> ParquetFeed:
        """Locate a feed's files and return the source for their storage format."""
        source_classes = {
            RAW_TABLE: ImportedFeed,
            f"{feed.name}.parquet": ParquetFeed,
            feed.name: LandingFolder,
        }
        folder, name = self._find(*source_classes)
        return source_classes[name](self.spark, feed, f"{folder.path}/{name}")

    def responses(self, feed: Feed) -> DataFrame:
        """Read a feed's landed responses, including duplicates."""
        return self.files(feed).read()

    def parsed(self, feed: Feed) -> DataFrame:
        """Parse a feed's responses into ``entries``, keeping duplicate and unparseable rows."""
        responses = self.responses(feed)
        if needs_repartition(responses):
            responses = responses.repartition(
                self.spark.sparkContext.defaultParallelism
            )
        return parse(responses, feed)

    def lists_by_owner(self) -> DataFrame:
        """Return distinct parseable top lists, partitioned by listener and range unless skewed."""
        top_lists = filter_readable(self.parsed(TOP_LIST_FEED))
        return deduplicate_responses(
            colocate(top_lists, LIST_KEY, like=self.responses(TOP_LIST_FEED))
        )

    def distinct_responses(self, feed: Feed) -> DataFrame:
        """Return a feed's deduplicated, parseable responses with their ``entries``."""
        return deduplicate_responses(filter_readable(self.parsed(feed)))

    def entries(self, feed: Feed) -> DataFrame:
        """Return a feed's typed entries, including those from duplicate responses."""
        return flatten(self.parsed(feed), feed)

    def _find(self, *names: str) -> tuple[Folder, str]:
        for folder, name in product(self._folders, names):
            if folder.has(name):
                return folder, name
        searched_paths = ", ".join(folder.path for folder in self._folders)
        raise FileNotFoundError(f"no {' or '.join(names)} in {searched_paths}")
