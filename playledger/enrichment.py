"""Look up dimension rows for the tracks referenced by facts, from landed feeds or the catalog."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.feeds import TRACK_FEED, Feed
from playledger.loading import insert_if_absent, filter_new_keys
from playledger.operators.dimensions import (
    attach_features,
    lookup_entries,
    build_dimension_rows,
)
from playledger.operators.keys import distinct_keys, flag_matches, approx_key_filter
from playledger.runtime import materialize
from playledger.sources.service import (
    ALBUM_ENDPOINT,
    ARTIST_ENDPOINT,
    FEATURE_ENDPOINT,
    TRACK_ENDPOINT,
    CatalogLookup,
)
from playledger.sources.warehouse import TableChange, Warehouse, append
from playledger.tables import ALBUMS, ARTISTS, TRACK_DETAILS, TRACKS, Table

_ENDPOINTS = {ARTISTS: ARTIST_ENDPOINT, ALBUMS: ALBUM_ENDPOINT}


@dataclass(frozen=True)
class DimensionSteps:
    """Deferred table changes for two commits. The second is computed after the first commits."""

    tracks: Callable[[], list[TableChange]]
    artists_and_albums: Callable[[], list[TableChange]]


def enrich_from_feeds(
    warehouse: Warehouse, track_ids: DataFrame, get_entries: Callable[[Feed], DataFrame]
) -> DimensionSteps:
    """Plan inserts of the earliest landed entries for the tracks and their artists and albums."""

    @cache
    def lookup_tracks() -> DataFrame:
        track_entries = lookup_entries(track_ids, get_entries(TRACK_FEED), "track_id")
        existing_ids = distinct_keys(warehouse.read(TRACKS), "track_id")
        # For existing tracks, only the artist and album ids are needed.
        new_track = F.when(
            ~F.col("is_held"), F.struct("track_id", *TRACK_DETAILS)
        ).alias("new")
        flagged = flag_matches(track_entries, existing_ids, ["track_id"], "is_held")
        return materialize(flagged.select("artist_id", "album_id", new_track))

    def build_inserts(tracks: DataFrame, *tables: Table) -> list[TableChange]:
        candidates = {
            table: build_dimension_rows(table, tracks, get_entries) for table in tables
        }
        return [
            insert_if_absent(warehouse, table, df) for table, df in candidates.items()
        ]

    return DimensionSteps(
        lambda: build_inserts(
            lookup_tracks().where("new IS NOT NULL").select("new.*"), TRACKS
        ),
        lambda: build_inserts(lookup_tracks(), ARTISTS, ALBUMS),
    )


def enrich_from_catalog(
    warehouse: Warehouse, track_ids: DataFrame, catalog: CatalogLookup
) -> DimensionSteps:
    """Plan catalog lookups for missing tracks, then for the tracks' missing artists and albums."""
    track_ids = materialize(track_ids)

    def fetch_tracks() -> list[TableChange]:
        return fetch_missing_tracks(
            catalog, filter_new_keys(warehouse, TRACKS, track_ids)
        )

    def fetch_artists_and_albums() -> list[TableChange]:
        candidate_tracks = warehouse.read(TRACKS).where(
            approx_key_filter(track_ids, "track_id")
        )
        matched_tracks = candidate_tracks.join(track_ids, "track_id", "left_semi")
        foreign_keys = materialize(matched_tracks.select("artist_id", "album_id"))
        ids = {table: distinct_keys(foreign_keys, *table.key) for table in _ENDPOINTS}
        missing_ids = {
            table: filter_new_keys(warehouse, table, df) for table, df in ids.items()
        }
        return fetch_missing_dimensions(catalog, missing_ids)

    return DimensionSteps(fetch_tracks, fetch_artists_and_albums)


def fetch_missing_tracks(
    catalog: CatalogLookup, missing_ids: DataFrame
) -> list[TableChange]:
    """Fetch missing tracks with their audio features and return inserts for those found."""
    responses = catalog(dict.fromkeys([TRACK_ENDPOINT, FEATURE_ENDPOINT], missing_ids))
    return [
        append(
            TRACKS,
            attach_features(responses[TRACK_ENDPOINT], responses[FEATURE_ENDPOINT]),
        )
    ]


def fetch_missing_dimensions(
    catalog: CatalogLookup, missing_ids: Mapping[Table, DataFrame]
) -> list[TableChange]:
    """Fetch missing artists and albums and return inserts for those found."""
    responses = catalog({_ENDPOINTS[table]: ids for table, ids in missing_ids.items()})
    return [append(table, responses[_ENDPOINTS[table]]) for table in missing_ids]
