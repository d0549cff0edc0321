"""The top-50 report, the denormalized play history, and audio feature summaries of top lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.times import duration_seconds
from playledger.loading import publish
from playledger.operators.balance import salted_left_join
from playledger.operators.keys import flag_matches
from playledger.sources.inputs import Inputs
from playledger.tables import ALBUMS, ARTISTS, LIST_KEY, TRACKS, Table

REPORT_VIEW = "top_50"

# Audio features included in the report, in output order.
REPORT_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "tempo",
    "time_signature",
    "valence",
)

# Track columns included in reports: names first, then details.
TRACK_NAME_COLUMNS = ("track_name", "artist_name", "album_name")
REPORT_DETAIL_COLUMNS = (
    "duration_s",
    "track_popularity",
    "artist_popularity",
    "album_popularity",
    *REPORT_FEATURES,
    "song_key",
    "release_date",
    "artist_genres",
)

# Track columns included in load results.
TRACK_SUMMARY_COLUMNS = (*TRACK_NAME_COLUMNS, "energy", "tempo")

# The report as a persistent view over the registered tables.
LIVE_REPORT_VIEW = f"reporting.{REPORT_VIEW}"
LIVE_REPORT_QUERY = f"""
    SELECT listener_id, {", ".join(TRACK_NAME_COLUMNS)}, rank, time_range, {", ".join(REPORT_DETAIL_COLUMNS)}
    FROM source.fact_top_50
    LEFT JOIN (
        SELECT track_id, track.name AS track_name, artist.name AS artist_name,
               album.name AS album_name, int(duration_ms DIV 1000) AS duration_s,
               track.popularity AS track_popularity, artist.popularity AS artist_popularity,
               album.popularity AS album_popularity, {", ".join(REPORT_FEATURES)},
               key_alpha AS song_key, release_date, genres AS artist_genres
        FROM source.dim_track AS track
        LEFT JOIN source.dim_song_key USING (key)
        LEFT JOIN source.dim_artist AS artist USING (artist_id)
        LEFT JOIN source.dim_album AS album USING (album_id)
    ) USING (track_id)
    WHERE is_current
"""

PROFILE_MEASURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "tempo",
    "popularity",
)


def with_song_key(tracks: DataFrame, song_keys: DataFrame) -> DataFrame:
    """Add ``song_key``, the label of the track's musical key, or null if the key has no label."""
    return tracks.join(
        song_keys.withColumnRenamed("key_alpha", "song_key"), "key", "left"
    )


def build_track_details(inputs: Inputs) -> DataFrame:
    """Left join each stored track to its primary artist, album and musical key.

    Joining the dimensions first means the much larger fact tables need only one join.
    """

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        shared_columns = ("name", "popularity", "genres")
        return df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in shared_columns}
        )

    return (
        with_song_key(prefix_columns(inputs.table(TRACKS), "track"), inputs.song_keys())
        .join(prefix_columns(inputs.table(ARTISTS), "artist"), "artist_id", "left")
        .join(prefix_columns(inputs.table(ALBUMS), "album"), "album_id", "left")
        .withColumn("duration_s", duration_seconds(F.col("duration_ms")))
    )


def publish_top_50(inputs: Inputs, view_name: str = REPORT_VIEW) -> DataFrame:
    """Create or replace the report's temporary view and return it as a DataFrame."""
    entries = inputs.current_rankings().join(
        build_track_details(inputs), "track_id", "left"
    )
    report = entries.select(
        "listener_id", *TRACK_NAME_COLUMNS, "rank", "time_range", *REPORT_DETAIL_COLUMNS
    )
    report.createOrReplaceTempView(view_name)
    return inputs.spark.table(view_name)


def top_50_report(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's current top 50 per time range, with track, artist and album details.

    The result has one row per current ranking, even if the track is missing from the catalog.
    """
    return publish_top_50(Inputs(spark, location))


def play_history_report(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Publish the full play log as a denormalized table with track details.

    Duplicates and plays with no matching track are kept. Rows are written without another shuffle
    after the join.
    """
    inputs = Inputs(spark, location)
    plays = inputs.all_plays()
    details = build_track_details(inputs).select(
        "track_id", *TRACK_NAME_COLUMNS, *REPORT_DETAIL_COLUMNS
    )
    joined = salted_left_join(plays, details, ["track_id"])
    report = joined.select(*plays.columns, *TRACK_NAME_COLUMNS, *REPORT_DETAIL_COLUMNS)
    table = Table("reporting", "play_history", dict(report.dtypes), key=())
    return publish(inputs, target, table, report)


def top_50_audio_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarize audio features, popularity, explicit share and release year per current list."""
    inputs = Inputs(spark, location)
    years = inputs.table(ALBUMS).select(
        "album_id", F.year("release_date").alias("release_year")
    )
    tracks = inputs.table(TRACKS).join(years, "album_id", "left")
    entries = flag_matches(inputs.current_rankings(), tracks, ["track_id"], "is_stored")
    return entries.groupBy(*LIST_KEY).agg(
        F.count("*").alias("entries"),
        F.count_if("is_stored").alias("known_tracks"),
        *(F.avg(name).alias(f"mean_{name}") for name in PROFILE_MEASURES),
        F.avg(F.col("explicit").cast("int")).alias("explicit_share"),
        # An exact median keeps one counter per distinct value, and years have low cardinality.
        F.median("release_year").alias("median_release_year"),
    )


def song_key_breakdown(spark: SparkSession, location: str) -> DataFrame:
    """Count current top-list entries by time range, musical key and mode, with all subtotals.

    Subtotal rows have ``all`` in each rolled-up column. Listener and track counts are exact.
    """
    inputs = Inputs(spark, location)
    tracks = with_song_key(inputs.table(TRACKS), inputs.song_keys())
    mode_name = F.when(F.col("mode") == 1, "major").when(F.col("mode") == 0, "minor")
    labels = tracks.select("track_id", "song_key", mode_name.alias("mode_name"))
    entries = inputs.current_rankings().join(labels, "track_id", "left")

    cube_columns = ("time_range", "song_key", "mode_name")
    return (
        entries.fillna("unknown", ["song_key", "mode_name"])
        .cube(*cube_columns)
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("listener_id").alias("listeners"),
            F.count_distinct("track_id").alias("tracks"),
        )
        .fillna("all", list(cube_columns))
    )
