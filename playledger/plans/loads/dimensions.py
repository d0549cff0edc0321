"""Standalone load jobs for the track, artist and album dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import feeds
from playledger.functions.arrays import first_element
from playledger.loading import insert_if_absent, open_target
from playledger.operators.dimensions import (
    kind_and_id,
    lookup_entries,
    distinct_track_ids,
    build_dimension_rows,
)
from playledger.operators.flatten import FETCH_ORDER, explode_entries
from playledger.operators.keys import flag_matches, union_by_name
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.sources.warehouse import Warehouse, replace
from playledger.tables import (
    ALBUMS,
    ARTISTS,
    AUDIO_FEATURES,
    DIMENSIONS,
    TRACK_DETAILS,
    TRACKS,
    Table,
)


def wanted_tracks(inputs: Inputs) -> DataFrame:
    """Return the distinct ids of all ranked or played tracks."""
    return distinct_track_ids(inputs.entries(feed) for feed in feeds.FACT_FEEDS)


def get_earliest_track_descriptions(inputs: Inputs) -> DataFrame:
    """Return the earliest description of each ranked or played track, even if already stored."""
    return lookup_entries(
        wanted_tracks(inputs), inputs.entries(feeds.TRACK_FEED), "track_id"
    )


def dimension_rows(inputs: Inputs, table: Table) -> DataFrame:
    """Build candidate rows for a dimension table from the landed responses."""
    return build_dimension_rows(
        table, get_earliest_track_descriptions(inputs), inputs.entries
    )


def _load(inputs: Inputs, target: str | None, table: Table) -> DataFrame:
    warehouse = open_target(inputs, target)
    warehouse.commit(insert_if_absent(warehouse, table, dimension_rows(inputs, table)))
    return warehouse.read(table)


def track_dimension_load(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Insert new ranked or played tracks with their audio features, and return the dimension."""
    return _load(Inputs(spark, location), target, TRACKS)


def artist_dimension_load(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Insert missing primary artists of ranked or played tracks, and return the dimension."""
    return _load(Inputs(spark, location), target, ARTISTS)


def album_dimension_load(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Insert missing albums of ranked or played tracks, and return the dimension."""
    return _load(Inputs(spark, location), target, ALBUMS)


def refresh_dimensions(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Load all three dimensions in one commit, skipping facts, and list the inserted rows."""
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    before = Warehouse(spark, warehouse.root)
    tracks = materialize(get_earliest_track_descriptions(inputs))
    candidates = {
        table: build_dimension_rows(table, tracks, inputs.entries)
        for table in DIMENSIONS.values()
    }
    warehouse.commit(
        *(insert_if_absent(warehouse, table, df) for table, df in candidates.items())
    )
    return get_inserted_dimension_rows(before, warehouse)


def get_inserted_dimension_rows(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return ``kind``, ``id`` and ``name`` for dimension rows inserted between two snapshots."""
    return union_by_name(
        after.appended_since(before, table).select(*kind_and_id(kind), "name")
        for kind, table in DIMENSIONS.items()
    )


def dimension_key_exists(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each track, artist and album id referenced in the feeds is already stored.

    Includes references from guest artists and plays without a valid timestamp, which loads skip.
    """
    inputs = Inputs(spark, location)

    def extract_ids(feed: feeds.Feed, **id_exprs_by_kind: str) -> DataFrame:
        id_structs = (
            F.struct(F.lit(kind).alias("kind"), F.expr(id_expr).alias("ids"))
            for kind, id_expr in id_exprs_by_kind.items()
        )
        entries = explode_entries(inputs.parsed(feed), feed).select(
            F.inline(F.array(*id_structs))
        )
        return entries.select("kind", F.explode("ids").alias("id"))

    referenced_ids = union_by_name(
        [
            extract_ids(feeds.TOP_LIST_FEED, track="array(entry.id)"),
            extract_ids(feeds.PLAY_FEED, track="array(entry.track.id)"),
            extract_ids(
                feeds.TRACK_FEED,
                artist="entry.artists.id",
                album="array(entry.album.id)",
            ),
        ]
    )
    existing_ids = union_by_name(
        inputs.table(table).select(*kind_and_id(kind))
        for kind, table in DIMENSIONS.items()
    )
    return flag_matches(
        referenced_ids.dropna().distinct(), existing_ids, ["kind", "id"], "is_stored"
    )


def track_dimension_upsert(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Upsert the latest values into the track dimension, and return each row with its change type.

    Each column takes its latest non-null value from the feeds, falling back to the stored value.
    New tracks in the track feed are inserted; audio features alone never create a row.
    """
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    existing = warehouse.read(TRACKS)

    detail_columns = [name for name in TRACK_DETAILS if name != "artist_id"]
    latest_details = _get_latest_values(
        inputs.entries(feeds.TRACK_FEED), detail_columns
    )
    latest_features = _get_latest_values(
        inputs.entries(feeds.FEATURE_FEED), list(AUDIO_FEATURES)
    )
    merged_columns = {
        name: F.coalesce(f"new_{name}", name)
        for name in (*detail_columns, *AUDIO_FEATURES)
    }
    upserted = (
        existing.join(latest_details, "track_id", "full")
        .join(latest_features, "track_id", "left")
        .withColumns(merged_columns)
        .withColumn("artist_id", first_element(F.col("artist_ids")))
    )
    warehouse.commit(replace(TRACKS, upserted))

    row_struct = F.struct(*TRACKS.columns)
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    old_rows = existing.select("track_id", row_struct.alias("old"))
    compared = warehouse.read(TRACKS).join(old_rows, "track_id", "left")
    return compared.select(*TRACKS.columns, change_type.alias("change"))


def _get_latest_values(entries: DataFrame, columns: list[str]) -> DataFrame:
    """Return the latest non-null value of each column per track, as ``new_<column>``."""
    fetch_order = F.struct(*FETCH_ORDER)
    return entries.groupBy("track_id").agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), fetch_order)).alias(
                f"new_{name}"
            )
            for name in columns
        )
    )
