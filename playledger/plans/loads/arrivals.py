"""Incremental ingestion of newly landed JSON files into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger import feeds, loading
from playledger.enrichment import DimensionSteps, enrich_from_catalog, enrich_from_feeds
from playledger.functions.times import LISTENING_ZONE
from playledger.operators.dimensions import get_earliest_entries
from playledger.operators.flatten import validate_responses
from playledger.operators.history import ReentryPolicy
from playledger.plans.loads.sync import SyncRun, build_change_report
from playledger.sources.inputs import Inputs
from playledger.sources.landing import import_landing_folders, read_raw_responses
from playledger.sources.service import CallPolicy, CatalogLookup, Service, open_catalog
from playledger.sources.warehouse import TableChange, Warehouse, replace
from playledger.streaming.runner import TriggerConfig, Stream, run_streams
from playledger.tables import ALBUMS, ARTISTS, AUDIO_FEATURES, TRACK_DETAILS, Table

# A track reference and its description can arrive in different runs, in either order. Persist all
# referenced tracks and the earliest description per id so that no response is parsed twice.
REFERENCED_TRACKS = Table(
    "staging", "named_tracks", {"track_id": "string"}, key=("track_id",)
)


def _description_table(kind: str, columns: dict[str, str]) -> Table:
    order_columns = {
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "position": "int",
    }
    return Table(
        "staging",
        f"{kind}_descriptions",
        columns | order_columns,
        key=tuple(columns)[:1],
    )


DESCRIPTION_TABLES = {
    feeds.TRACK_FEED: _description_table(
        "track", {"track_id": "string", **TRACK_DETAILS}
    ),
    feeds.FEATURE_FEED: _description_table(
        "feature", {"track_id": "string", **AUDIO_FEATURES}
    ),
    feeds.ARTIST_FEED: _description_table("artist", dict(ARTISTS.columns)),
    feeds.ALBUM_FEED: _description_table("album", dict(ALBUMS.columns)),
}


def load_arrivals(
    warehouse: Warehouse,
    *parsed_dfs: DataFrame,
    catalog: CatalogLookup | None,
    zone: str,
    reentry: ReentryPolicy,
) -> list[TableChange]:
    """Run all sync steps on a batch of new responses from every feed. The load is idempotent."""
    validated = {
        feed: validate_responses(df, feed)
        for feed, df in zip(feeds.ALL_FEEDS, parsed_dfs, strict=True)
    }
    run = SyncRun(
        warehouse,
        validated,
        zone,
        reentry,
        loading.Listeners.of(validated[feeds.TOP_LIST_FEED]),
    )
    if catalog:
        run.load(enrich_from_catalog(warehouse, run.wanted_tracks(), catalog))
    else:
        run.load(_cumulative_dimension_steps(warehouse, run))
    return []


def _cumulative_dimension_steps(warehouse: Warehouse, run: SyncRun) -> DimensionSteps:
    """Stage a run's track ids and descriptions, then build dimension steps from all staged rows."""

    def merge_descriptions(feed: feeds.Feed, table: Table) -> TableChange:
        combined = warehouse.read(table).union(table.conform(run.entries(feed)))
        return replace(table, get_earliest_entries(combined, *table.key))

    track_inserts = loading.insert_if_absent(
        warehouse, REFERENCED_TRACKS, run.wanted_tracks()
    )
    warehouse.commit(
        track_inserts,
        *(
            merge_descriptions(feed, table)
            for feed, table in DESCRIPTION_TABLES.items()
        ),
    )
    descriptions = {
        feed: warehouse.read(table) for feed, table in DESCRIPTION_TABLES.items()
    }
    return enrich_from_feeds(
        warehouse, warehouse.read(REFERENCED_TRACKS), descriptions.get
    )


def landing_sync(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
    zone: str = LISTENING_ZONE,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Import and load new JSON files from the landing folders, and return a change report.

    The first folder in ``location`` has one JSON Lines subfolder per feed. The raw table is stored
    in the warehouse. Import and load are checkpointed separately, so the next run resumes after a
    failure at any point. If ``service`` is given, missing catalog rows are fetched from it instead
    of being read from landed responses.
    """
    before = loading.open_target(Inputs(spark, location), target)
    raw_before = read_raw_responses(spark, before.root)
    raw_after = import_landing_folders(spark, str(location).split(",")[0], before.root)
    imported = Inputs(spark, before.root)
    sources = [imported.files(feed) for feed in feeds.ALL_FEEDS]
    catalog = open_catalog(imported, service, policy) if service else None
    process_batch = partial(load_arrivals, catalog=catalog, zone=zone, reentry=reentry)
    run_streams(
        Stream("arrivals", sources, before.root, process_batch, TriggerConfig())
    )
    return build_change_report(
        before, Warehouse(spark, before.root), raw=(raw_before, raw_after)
    )
