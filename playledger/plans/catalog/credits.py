"""Artist credits on tracks and albums, and the collaboration graph derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.arrays import distinct_elements
from playledger.loading import publish
from playledger.operators.graphs import (
    connected_components,
    count_neighbours,
    shortest_hops,
)
from playledger.operators.keys import flag_matches, join_skewed_aggregate
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs
from playledger.tables import ALBUMS, ARTISTS, TRACKS, Table

TRACK_ARTISTS = Table(
    "reporting",
    "track_artists",
    {
        "track_id": "string",
        "artist_id": "string",
        "position": "int",
        "is_primary": "boolean",
        "is_stored": "boolean",
        "artist_name": "string",
    },
    key=("track_id", "artist_id"),
)


def explode_album_tracks(inputs: Inputs) -> DataFrame:
    """Return one row per album and distinct ``track_id``, with a ``listed_tracks`` count."""
    albums = inputs.table(ALBUMS).withColumn(
        "track_ids", distinct_elements(F.col("track_ids"))
    )
    return albums.select(
        "album_id",
        "total_tracks",
        F.size("track_ids").alias("listed_tracks"),
        F.explode("track_ids").alias("track_id"),
    )


def track_artist_bridge(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Write the bridge table between tracks and all their credited artists.

    Loads fetch only primary artists, so featured artists are often missing from the artist
    dimension. Their credits are kept, with ``is_stored`` set to false.
    """
    inputs = Inputs(spark, location)
    credits = (
        inputs.table(TRACKS)
        .select("track_id", F.posexplode("artist_ids").alias("index", "artist_id"))
        .where(F.col("artist_id").isNotNull())
        .groupBy("track_id", "artist_id")
        .agg((F.min("index") + 1).alias("position"))
        .withColumn("is_primary", F.col("position") == 1)
    )
    artist_names = inputs.table(ARTISTS).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    bridge = flag_matches(credits, artist_names, ["artist_id"], "is_stored")
    return publish(inputs, target, TRACK_ARTISTS, bridge)


def album_artists(spark: SparkSession, location: str) -> DataFrame:
    """Derive each album's artists from the credits of its stored tracks.

    ``on_every_track`` marks the likely album artists; ``album_complete`` indicates whether all of
    the album's tracks were found in the track dimension.
    """
    inputs = Inputs(spark, location)
    tracks = inputs.table(TRACKS).select(
        "track_id", F.col("artist_id").alias("lead"), "artist_ids"
    )
    matched = explode_album_tracks(inputs).join(tracks, "track_id")
    albums = matched.groupBy("album_id", "total_tracks").agg(
        F.count("*").alias("known_tracks")
    )
    credits = (
        matched.withColumn(
            "artist_id", F.explode(distinct_elements(F.col("artist_ids")))
        )
        .groupBy("album_id", "artist_id")
        .agg(
            F.count("*").alias("credited_tracks"),
            F.count_if(F.col("lead") == F.col("artist_id")).alias("lead_tracks"),
        )
    )
    return credits.join(albums, "album_id").select(
        *credits.columns,
        "known_tracks",
        (F.col("credited_tracks") == F.col("known_tracks")).alias("on_every_track"),
        F.col("known_tracks").eqNullSafe(F.col("total_tracks")).alias("album_complete"),
    )


def _build_artist_cliques(inputs: Inputs) -> DataFrame:
    """Build the collaboration graph, with one clique per distinct set of co-credited artists."""
    artist_set = F.sort_array(distinct_elements(F.col("artist_ids"))).alias("line_up")
    cliques = (
        inputs.table(TRACKS).groupBy(artist_set).agg(F.min("track_id").alias("clique"))
    )
    return materialize(cliques.select("clique", F.explode("line_up").alias("node")))


def artist_collaboration_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find the collaboration graph's connected components, labelled by their smallest artist id."""
    cliques = _build_artist_cliques(Inputs(spark, location))
    artists = connected_components(cliques)
    component_sizes = artists.groupBy("component").agg(F.count("*").alias("group_size"))
    with_degree = artists.join(count_neighbours(cliques), "node")
    return join_skewed_aggregate(with_degree, component_sizes, ["component"]).select(
        F.col("node").alias("artist_id"),
        F.col("component").alias("group_id"),
        "group_size",
        F.col("neighbours").alias("collaborators"),
    )


def artist_collaboration_distance(spark: SparkSession, location: str) -> DataFrame:
    """Compute each artist's shortest-path distance to the artist with the most collaborators.

    ``via_artist_id`` is the next hop towards that hub. It and ``hops`` are null if no path exists.
    """
    cliques = _build_artist_cliques(Inputs(spark, location))
    highest_degree = (
        count_neighbours(cliques).orderBy(F.desc("neighbours"), "node").limit(1)
    )
    hub = materialize(highest_degree.select("node"))
    artists = cliques.select("node").distinct()
    return artists.join(shortest_hops(cliques, hub), "node", "left").select(
        F.col("node").alias("artist_id"),
        hub.scalar().alias("hub_id"),
        "hops",
        F.col("via").alias("via_artist_id"),
    )
