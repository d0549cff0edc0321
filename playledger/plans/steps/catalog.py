"""Load steps that turn referenced track IDs into catalog dimension rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import feeds
from playledger.functions.arrays import distinct_elements
from playledger.functions.times import duration_seconds, parse_release_date
from playledger.operators.dimensions import (
    attach_features,
    get_earliest_entries,
    kind_and_id,
    lookup_entries,
)
from playledger.operators.flatten import explode_entries
from playledger.operators.keys import union_by_name
from playledger.plans.loads.dimensions import (
    get_earliest_track_descriptions,
    dimension_rows,
    wanted_tracks,
)
from playledger.plans.rankings.report import with_song_key
from playledger.sources.inputs import Inputs
from playledger.tables import ALBUMS, ARTISTS, AUDIO_FEATURES, DIMENSIONS, TRACKS


def wanted_track_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct IDs of all ranked or played tracks, which a run must look up."""
    return wanted_tracks(Inputs(spark, location))


def winning_descriptions(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest feed entry for each track, artist and album, which a load would store."""
    inputs = Inputs(spark, location)

    def select_earliest(kind: str, key: str) -> DataFrame:
        entries = get_earliest_entries(inputs.entries(feeds.DIMENSION_FEEDS[kind]), key)
        return entries.select(*kind_and_id(kind), "response_id", "position", "name")

    return union_by_name(
        select_earliest(kind, *table.key) for kind, table in DIMENSIONS.items()
    )


def lookup_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Return candidate rows for the track dimension, before existing keys are filtered out."""
    return dimension_rows(Inputs(spark, location), TRACKS)


def lookup_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return candidate rows for the artist dimension, before existing keys are filtered out."""
    return dimension_rows(Inputs(spark, location), ARTISTS)


def lookup_albums(spark: SparkSession, location: str) -> DataFrame:
    """Return candidate rows for the album dimension, before existing keys are filtered out."""
    return dimension_rows(Inputs(spark, location), ALBUMS)


def lookup_audio_features(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest audio features for each ranked or played track that has them."""
    inputs = Inputs(spark, location)
    features = lookup_entries(
        wanted_tracks(inputs), inputs.entries(feeds.FEATURE_FEED), "track_id"
    )
    return features.select("track_id", *AUDIO_FEATURES)


def described_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Return every track in the feed, played or not, with its audio features (null if missing)."""
    inputs = Inputs(spark, location)
    tracks = get_earliest_entries(inputs.entries(feeds.TRACK_FEED), "track_id")
    return attach_features(tracks, inputs.entries(feeds.FEATURE_FEED))


def lead_and_guest_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return each ranked or played track's primary artist (loaded) and guests (not loaded)."""
    guest_ids = F.array_except(
        distinct_elements(F.col("artist_ids")), F.array("artist_id")
    )
    tracks = get_earliest_track_descriptions(Inputs(spark, location))
    return tracks.select("track_id", "artist_id", guest_ids.alias("guest_ids"))


def album_track_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return each album's ordered track IDs and the number of tracks omitted from the response."""
    albums = get_earliest_entries(
        Inputs(spark, location).entries(feeds.ALBUM_FEED), "album_id"
    )
    unlisted_count = F.col("total_tracks") - F.array_size("track_ids")
    return albums.select(
        "album_id", "track_ids", unlisted_count.alias("unlisted_tracks")
    )


def release_date_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return each distinct raw release date string with its album count and parsed date."""
    entries = explode_entries(
        Inputs(spark, location).parsed(feeds.ALBUM_FEED), feeds.ALBUM_FEED
    )
    raw_dates = entries.groupBy(F.col("entry.release_date").alias("date_text")).agg(
        F.count_distinct("entry.id").alias("albums")
    )
    return raw_dates.withColumn("release_date", parse_release_date(F.col("date_text")))


def track_song_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each stored track's musical key and the label used for it in reports."""
    inputs = Inputs(spark, location)
    tracks = with_song_key(inputs.table(TRACKS), inputs.song_keys())
    return tracks.select("track_id", "key", "song_key")


def track_length_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count stored tracks by duration in whole seconds, as shown in reports."""
    seconds = duration_seconds(F.col("duration_ms")).alias("duration_s")
    return (
        Inputs(spark, location)
        .table(TRACKS)
        .groupBy(seconds)
        .agg(F.count("*").alias("tracks"))
    )
