"""Look up the catalog entries a load needs and build dimension rows from them.

Facts reference tracks, and a track's entry references its first artist and its album. Each id has
many entries; the earliest is used in full, without merging in fields from later ones.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.feeds import ALBUM_FEED, ARTIST_FEED, FEATURE_FEED, Feed
from playledger.operators.flatten import FETCH_ORDER
from playledger.operators.keys import distinct_keys, first_per_key, union_by_name
from playledger.tables import (
    ALBUMS,
    ARTISTS,
    AUDIO_FEATURES,
    DIMENSIONS,
    TRACK_DETAILS,
    TRACKS,
    Table,
)


def distinct_track_ids(fact_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ``track_id`` values across any number of ranking or play DataFrames."""
    return distinct_keys(
        union_by_name(df.select("track_id") for df in fact_dfs), "track_id"
    )


def get_earliest_entries(entries: DataFrame, key: str) -> DataFrame:
    """Return the earliest fetched catalog entry for each key."""
    return first_per_key(entries, [key], FETCH_ORDER)


def lookup_entries(ids: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Return the earliest catalog entry for each of ``ids``, omitting ids with no match."""
    return get_earliest_entries(entries, key).join(
        distinct_keys(ids, key), key, "left_semi"
    )


def attach_features(tracks: DataFrame, feature_entries: DataFrame) -> DataFrame:
    """Build track dimension rows with each track's earliest audio features, or nulls if missing."""
    features = get_earliest_entries(feature_entries, "track_id").select(
        "track_id", *AUDIO_FEATURES
    )
    return tracks.select("track_id", *TRACK_DETAILS).join(features, "track_id", "left")


def build_dimension_rows(
    table: Table, tracks: DataFrame, get_entries: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Build the track, artist or album dimension rows for the catalog entries in ``tracks``."""
    if table is TRACKS:
        return attach_features(tracks, get_entries(FEATURE_FEED))
    feed = {ARTISTS: ARTIST_FEED, ALBUMS: ALBUM_FEED}[table]
    return table.conform(lookup_entries(tracks, get_entries(feed), *table.key))


def kind_and_id(kind: str) -> tuple[Column, Column]:
    """Return the ``kind`` and ``id`` columns that identify a row in a union of the dimensions."""
    return F.lit(kind).alias("kind"), F.col(*DIMENSIONS[kind].key).alias("id")
