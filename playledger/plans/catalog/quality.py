"""Catalog data quality checks: referential integrity, drift, artist mismatches and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.feeds import ALBUM_FEED, DIMENSION_FEEDS
from playledger.functions.arrays import distinct_elements
from playledger.functions.text import normalize_title
from playledger.operators.dimensions import get_earliest_entries, kind_and_id
from playledger.operators.flatten import FETCH_ORDER
from playledger.operators.keys import (
    filter_new_rows,
    first_per_key,
    join_skewed_aggregate,
    union_by_name,
)
from playledger.operators.sequences import gap_bucket, with_island_number
from playledger.sources.inputs import Inputs
from playledger.tables import (
    ALBUMS,
    ARTISTS,
    DIMENSIONS,
    PLAYS,
    RANKINGS,
    TRACKS,
    Table,
)

# Foreign key name -> (source table, source column, referenced dimension).
FOREIGN_KEYS = {
    "play_track": (PLAYS, "track_id", TRACKS),
    "ranking_track": (RANKINGS, "track_id", TRACKS),
    "album_track": (ALBUMS, "track_ids", TRACKS),
    "track_artist": (TRACKS, "artist_id", ARTISTS),
    "track_credit": (TRACKS, "artist_ids", ARTISTS),
    "track_album": (TRACKS, "album_id", ALBUMS),
}

# Fields that the service is known to update after they are first fetched.
DRIFT_FIELDS = {
    "track": ("name", "popularity", "duration_ms", "album_id"),
    "artist": ("name", "popularity", "genres"),
    "album": ("name", "popularity", "total_tracks"),
}


def find_dangling_ids(inputs: Inputs, dimension: Table) -> DataFrame:
    """Count ``referring_rows`` per foreign key (``link``) and ``missing_id`` of a dimension."""

    def select_references(fk_name: str, source: Table, column: str) -> DataFrame:
        ids = F.col(column)
        if source.is_array(column):
            ids = F.explode(distinct_elements(ids))
        return inputs.table(source).select(
            F.lit(fk_name).alias("link"), ids.alias("missing_id")
        )

    references = union_by_name(
        select_references(fk_name, source, column)
        for fk_name, (source, column, referenced_table) in FOREIGN_KEYS.items()
        if referenced_table is dimension
    )
    counts = (
        references.dropna()
        .groupBy("link", "missing_id")
        .agg(F.count("*").alias("referring_rows"))
    )
    existing_ids = inputs.table(dimension).select(
        F.col(*dimension.key).alias("missing_id")
    )
    return filter_new_rows(counts, existing_ids, ["missing_id"])


def missing_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return referenced ids that are missing from the dimensions and need to be refetched."""
    inputs = Inputs(spark, location)
    return union_by_name(
        find_dangling_ids(inputs, dimension) for dimension in DIMENSIONS.values()
    )


def catalog_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return fields where the insert-only dimensions differ from the latest fetched record."""
    inputs = Inputs(spark, location)

    def compare_to_latest(kind: str, table: Table) -> DataFrame:
        (key,), fields = table.key, DRIFT_FIELDS[kind]
        entries = inputs.entries(DIMENSION_FEEDS[kind])
        latest = first_per_key(entries, [key], [F.desc(name) for name in FETCH_ORDER])

        def cast_to_string(side: str, field: str) -> Column:
            value = F.col(f"{side}.{field}")
            text = (
                F.array_join(value, "|")
                if table.is_array(field)
                else value.cast("string")
            )
            return text.alias(f"{side}_value")

        comparisons = (
            F.struct(
                F.lit(name).alias("field"),
                cast_to_string("stored", name),
                cast_to_string("latest", name),
            )
            for name in fields
        )
        joined = inputs.table(table).alias("stored").join(latest.alias("latest"), key)
        return joined.select(*kind_and_id(kind), F.inline(F.array(*comparisons)))

    compared = union_by_name(
        compare_to_latest(kind, table) for kind, table in DIMENSIONS.items()
    )
    return compared.where(~F.col("stored_value").eqNullSafe(F.col("latest_value")))


def album_artist_check(spark: SparkSession, location: str) -> DataFrame:
    """Check the data model's assumption that each track's primary artist is its album artist.

    The verdict is ``match``, ``guest`` if the album artist is a secondary credit, ``other`` if the
    album artist is not credited, or ``unknown`` if either artist id is null.
    """
    inputs = Inputs(spark, location)
    albums = get_earliest_entries(inputs.entries(ALBUM_FEED), "album_id")
    artist = F.col("artist_id")
    album_artist = F.col("album_artist_id")
    verdict = (
        F.when(artist.isNull() | album_artist.isNull(), "unknown")
        .when(artist == album_artist, "match")
        .when(F.array_contains("artist_ids", album_artist), "guest")
        .otherwise("other")
    )
    tracks = join_skewed_aggregate(
        inputs.table(TRACKS),
        albums.select("album_id", album_artist),
        ["album_id"],
        "left",
    )
    return tracks.select(
        "track_id", "album_id", artist, album_artist, verdict.alias("verdict")
    )


def duplicate_recordings(
    spark: SparkSession, location: str, *, tolerance_ms: int = 2000
) -> DataFrame:
    """Find recordings stored under multiple track ids and pick the most popular id as canonical.

    Tracks match if they share an artist and title and their durations are within the tolerance.
    Matches are transitive. Groups are found by sorting on duration (gaps and islands), which avoids
    pairwise comparison.
    """
    song_key = ["artist_id", "title"]
    tracks = (
        Inputs(spark, location)
        .table(TRACKS)
        .dropna(subset=["artist_id", "duration_ms"])
        .withColumn("title", normalize_title(F.col("name")))
        .withColumn("cell", gap_bucket(F.col("duration_ms"), tolerance_ms))
        .where(F.col("title") != "")
    )
    popularity = F.col("popularity").cast("bigint")
    sort_key = F.struct(popularity.isNull(), -popularity, "track_id")
    buckets = tracks.groupBy(*song_key, "cell").agg(
        F.min("duration_ms").alias("low"),
        F.max("duration_ms").alias("high"),
        F.count("*").alias("size"),
        F.min(sort_key).alias("best"),
    )
    low = F.col("low").cast("bigint")
    high = F.col("high")
    islands = with_island_number(
        buckets, "chain", group=song_key, low=low, high=high, max_gap=tolerance_ms
    )
    recording_window = Window.partitionBy(*song_key, "chain")
    duplicate_groups = islands.select(
        *song_key,
        "cell",
        F.min("best").over(recording_window)["track_id"].alias("canonical_track_id"),
        F.sum("size").over(recording_window).alias("group_size"),
    ).where(F.col("group_size") > 1)
    return tracks.join(duplicate_groups, [*song_key, "cell"]).select(
        "track_id", *song_key, "canonical_track_id", "group_size"
    )
