"""The warehouse data model: the schema, key and partitioning of each table."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.constants import typed_literal


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Partitioning:
    """A SQL expression for a row's partition value, and whether it has high cardinality."""

    expression: str = "'all'"
    is_fine: bool = False


# Mutable rows are bucketed by listener, so a small batch rewrites only some of the buckets.
LISTENER_BUCKETS = 16
LISTENER_BUCKET = f"pmod(hash(listener_id), {LISTENER_BUCKETS})"


def by_day(time_column: str) -> Partitioning:
    """Partition by the day of a date or timestamp column, such as ``2024-03-10``."""
    return Partitioning(f"CAST({time_column} AS date)", is_fine=True)


def by_week(time_column: str) -> Partitioning:
    """Partition by week, using its Monday as the partition value."""
    return Partitioning(f"trunc(CAST({time_column} AS date), 'week')", is_fine=True)


def by_month(time_column: str) -> Partitioning:
    """Partition by month, using its first day as the partition value."""
    return Partitioning(f"trunc(CAST({time_column} AS date), 'month')", is_fine=True)


def with_listener_buckets(base: Partitioning) -> Partitioning:
    """Split each partition into listener hash buckets, such as ``2024-03-04.7``."""
    return Partitioning(
        f"concat({base.expression}, '.', {LISTENER_BUCKET})", is_fine=True
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    The rows of a partition are stored together and can be read or overwritten independently of
    other partitions. ``extract`` is the table's name in a plain folder of Parquet tables.
    """

    namespace: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitioned_by: Partitioning = Partitioning()
    extract: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def partition(self) -> Column:
        """A row's partition value, as a string column."""
        return F.expr(self.partitioned_by.expression).cast("string")

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type."""
        return [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]

    def is_array(self, column: str) -> bool:
        return self.columns[column].startswith("array")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` by name and cast them to the declared types."""
        return df.selectExpr(*self.casts)

    def scan(self, spark: SparkSession, paths: Collection[str]) -> DataFrame:
        """Read Parquet files or folders with the declared schema."""
        if not paths:
            return self.empty(spark)
        df = spark.read.schema(self.schema).parquet(*sorted(paths))
        # Partition discovery can add columns that are not in the declared schema.
        return df if df.columns == list(self.columns) else self.conform(df)

    def literal(self, spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
        """Build a small DataFrame, such as model coefficients, from tuples in schema order."""
        records = [dict(zip(self.columns, row, strict=True)) for row in rows]
        values = typed_literal(records, f"array<struct<{self.schema}>>")
        return spark.range(1, numPartitions=1).select(F.inline(values))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that lets the optimizer prune joins and unions with it."""
        nulls_df = spark.range(1).selectExpr(
            *(f"NULL AS `{name}`" for name in self.columns)
        )
        return self.conform(nulls_df).where(F.lit(False))


# Maps each top list time range to its rank column in side-by-side reports.
RANK_COLUMNS = {
    "short_term": "short_rank",
    "medium_term": "medium_rank",
    "long_term": "long_rank",
}

# Maximum number of entries the service returns in a top list or a poll of recent plays.
LIST_LENGTH = 50

LIST_KEY = ("listener_id", "time_range")
SLOT_KEY = (*LIST_KEY, "rank")

TRACK_DETAILS = {
    "artist_id": "string",
    "artist_ids": "array<string>",
    "name": "string",
    "duration_ms": "int",
    "explicit": "boolean",
    "popularity": "int",
    "album_id": "string",
}

AUDIO_FEATURES = {
    "danceability": "double",
    "energy": "double",
    "key": "int",
    "loudness": "double",
    "mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "int",
}

# The nine continuous features; key, mode and time signature are categorical.
AUDIO_MEASURES = tuple(
    name for name, dtype in AUDIO_FEATURES.items() if dtype == "double"
)

TRACKS = Table(
    "source",
    "dim_track",
    {"track_id": "string", **TRACK_DETAILS, **AUDIO_FEATURES},
    key=("track_id",),
    extract="stored_tracks.parquet",
)

ARTISTS = Table(
    "source",
    "dim_artist",
    {
        "artist_id": "string",
        "name": "string",
        "genres": "array<string>",
        "popularity": "int",
    },
    key=("artist_id",),
    extract="stored_artists.parquet",
)

ALBUMS = Table(
    "source",
    "dim_album",
    {
        "album_id": "string",
        "name": "string",
        "popularity": "int",
        "release_date": "date",
        "total_tracks": "int",
        "track_ids": "array<string>",
    },
    key=("album_id",),
    extract="stored_albums.parquet",
)

SONG_KEYS = Table(
    "source",
    "dim_song_key",
    {"key": "int", "key_alpha": "string"},
    key=("key",),
    extract="song_keys.parquet",
)

# ``played_at`` is in the listeners' local time. All other warehouse timestamps are UTC.
PLAYS = Table(
    "source",
    "fact_recently_played",
    {"listener_id": "bigint", "track_id": "string", "played_at": "timestamp_ntz"},
    key=("listener_id", "played_at", "track_id"),
    partitioned_by=by_month("played_at"),
    extract="stored_plays.parquet",
)

# Plays of a listener's local files, which have no track id, moved here from the play log.
UNTRACKED_PLAYS = Table(
    "source",
    "untracked_plays",
    {"listener_id": "bigint", "played_at": "timestamp_ntz"},
    key=("listener_id", "played_at"),
    partitioned_by=PLAYS.partitioned_by,
)

# Closed rows are immutable, so a merge rewrites only buckets of current rows.
RANKINGS = Table(
    "source",
    "fact_top_50",
    {
        "listener_id": "bigint",
        "track_id": "string",
        "rank": "int",
        "time_range": "string",
        "is_current": "boolean",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    key=(*SLOT_KEY, "track_id"),
    partitioned_by=Partitioning(
        f"IF(is_current, concat('current.', {LISTENER_BUCKET}), 'closed')", is_fine=True
    ),
    extract="stored_rankings.parquet",
)
CLOSED_PARTITION = "closed"

# ``response_id`` breaks ties between lists with the same fetch time.
RANKING_STAGE = Table(
    "staging",
    "fact_top_50_stage",
    {**RANKINGS.columns, "response_id": "bigint"},
    key=("response_id", "rank"),
)

# Each load's high-water mark per list. Tracked separately, as unchanged lists add no history rows.
APPLIED_LISTS = Table(
    "staging",
    "applied_lists",
    {"listener_id": "bigint", "time_range": "string", "applied_until": "timestamp_ntz"},
    key=(*LIST_KEY, "applied_until"),
)

# Position 0 refers to a whole response; any other position refers to a single entry.
QUARANTINE = Table(
    "staging",
    "quarantine",
    {
        "feed": "string",
        "response_id": "bigint",
        "position": "int",
        "fetched_at": "timestamp_ntz",
        "reason": "string",
        "payload": "string",
    },
    key=("feed", "response_id", "position"),
    partitioned_by=Partitioning("feed"),
)

DIMENSIONS = {"track": TRACKS, "artist": ARTISTS, "album": ALBUMS}

# The five tables that loads maintain, keyed by their names in run reports. Dimensions come first.
CORE_TABLES = {
    "tracks": TRACKS,
    "artists": ARTISTS,
    "albums": ALBUMS,
    "rankings": RANKINGS,
    "plays": PLAYS,
}
