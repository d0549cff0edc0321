"""Flatten each feed into a typed table.

Responses are deduplicated, and unparseable ones produce no rows. Entries without an id are dropped
without shifting the positions of the remaining entries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import feeds
from playledger.functions.times import LISTENING_ZONE, utc_to_local
from playledger.operators.flatten import (
    flatten,
    deduplicate_responses,
    page,
    filter_readable,
)
from playledger.sources.inputs import Inputs
from playledger.tables import ALBUMS, ARTISTS, AUDIO_FEATURES, TRACK_DETAILS

_LINEAGE_COLUMNS = ("response_id", "position", "fetched_at")
_RANKING_ENTRY_COLUMNS = (
    "response_id",
    "listener_id",
    "time_range",
    "fetched_at",
    "rank",
    "track_id",
)


def _entries(spark: SparkSession, location: str, feed: feeds.Feed) -> DataFrame:
    return flatten(Inputs(spark, location).distinct_responses(feed), feed)


def flatten_top_lists(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per top-list entry, ranked by its position in the list."""
    entries = _entries(spark, location, feeds.TOP_LIST_FEED)
    return entries.select(*_RANKING_ENTRY_COLUMNS, F.lit(True).alias("is_current"))


def top_list_page(
    spark: SparkSession,
    location: str,
    *,
    time_range: str = "long_term",
    offset: int = 10,
    limit: int = 20,
) -> DataFrame:
    """Return one page of every top list for a time range. Ranks start at 1 on each page."""
    top_lists = filter_readable(Inputs(spark, location).parsed(feeds.TOP_LIST_FEED))
    pages = page(top_lists.where(F.col("time_range") == time_range), offset, limit)
    return flatten(deduplicate_responses(pages), feeds.TOP_LIST_FEED).select(
        *_RANKING_ENTRY_COLUMNS
    )


def flatten_recent_plays(
    spark: SparkSession, location: str, *, zone: str = LISTENING_ZONE
) -> DataFrame:
    """Return one row per polled play with a valid timestamp, in both UTC and local time.

    Polls overlap, so a play appears once for each poll that returned it.
    """
    played_at = utc_to_local(F.col("played_utc"), zone).alias("played_at")
    plays = _entries(spark, location, feeds.PLAY_FEED)
    return plays.select(
        *_LINEAGE_COLUMNS, "listener_id", "track_id", "played_utc", played_at
    )


def flatten_tracks(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per track entry, with its primary artist, ordered artist list and album."""
    return _entries(spark, location, feeds.TRACK_FEED).select(
        *_LINEAGE_COLUMNS, "track_id", *TRACK_DETAILS
    )


def flatten_audio_features(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per audio features entry, with the track's twelve feature values unchanged."""
    features = _entries(spark, location, feeds.FEATURE_FEED)
    return features.select(*_LINEAGE_COLUMNS, "track_id", *AUDIO_FEATURES)


def flatten_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per artist entry, with the genre list unchanged."""
    return _entries(spark, location, feeds.ARTIST_FEED).select(
        *_LINEAGE_COLUMNS, *ARTISTS.columns
    )


def flatten_albums(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per album entry, with a full release date and the listed track ids.

    The service truncates the track list of long albums, so ``total_tracks`` can exceed its length.
    """
    return _entries(spark, location, feeds.ALBUM_FEED).select(
        *_LINEAGE_COLUMNS, *ALBUMS.columns
    )
