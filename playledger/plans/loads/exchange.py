"""Jobs that integrate with external systems: the catalog service and the export database."""

from dataclasses import astuple
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.enrichment import fetch_missing_dimensions, fetch_missing_tracks
from playledger.loading import open_target
from playledger.operators.history import ReentryPolicy
from playledger.operators.keys import flag_matches, union_by_name
from playledger.plans.catalog.quality import find_dangling_ids
from playledger.plans.loads.dimensions import get_inserted_dimension_rows, wanted_tracks
from playledger.runtime import run_in_parallel, is_single_process, materialize
from playledger.sources.database import Database, export_table, trial_database
from playledger.sources.inputs import Inputs
from playledger.sources.service import (
    ALBUM_ENDPOINT,
    ARTIST_ENDPOINT,
    ENDPOINTS,
    FEATURE_ENDPOINT,
    TRACK_ENDPOINT,
    CallPolicy,
    Service,
    parse_endpoint_responses,
    build_archive_service,
    call_service,
    open_catalog,
    plan_calls,
)
from playledger.sources.warehouse import Warehouse
from playledger.tables import (
    ALBUMS,
    ARTISTS,
    DIMENSIONS,
    PLAYS,
    RANKINGS,
    TRACKS,
    UNTRACKED_PLAYS,
    Table,
)

EXPORT_CONFIG_PREFIX = "spark.playledger.export"

EXPORT_REPORT = Table(
    "reporting",
    "export_report",
    {
        "table_name": "string",
        "rows_inserted": "bigint",
        "rows_closed": "bigint",
        "rows_held": "bigint",
    },
    key=("table_name",),
)


def batched_catalog_lookup(
    spark: SparkSession,
    location: str,
    *,
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Look up all ids that a load needs from the catalog service, in size-limited batches.

    Tracks and features are requested first, then the primary artists and albums of the tracks
    found. Returns one row per requested id, with its call and whether it was found. Without a
    ``service``, requests are served from the landed catalog responses.
    """
    inputs = Inputs(spark, location)
    service = service or build_archive_service(inputs)
    track_lookups = dict.fromkeys(
        [TRACK_ENDPOINT, FEATURE_ENDPOINT], wanted_tracks(inputs)
    )
    calls = call_service(plan_calls(track_lookups), service, policy)
    artist_album_lookups = dict.fromkeys(
        [ARTIST_ENDPOINT, ALBUM_ENDPOINT],
        parse_endpoint_responses(calls, TRACK_ENDPOINT),
    )
    calls = calls.unionByName(
        call_service(plan_calls(artist_album_lookups), service, policy)
    )

    requested_ids = calls.select(
        "kind",
        F.explode("ids").alias("id"),
        F.concat_ws("-", "kind", "response_id").alias("call_id"),
        F.size("ids").alias("call_size"),
    )
    results = union_by_name(
        parse_endpoint_responses(calls, endpoint).withColumns(
            {"kind": F.lit(endpoint.kind), "id": F.col(endpoint.key)}
        )
        for endpoint in ENDPOINTS
    )
    flagged = flag_matches(
        requested_ids, results.select("kind", "id", "name"), ["kind", "id"], "found"
    )
    return flagged.select("kind", "id", "found", "name", "call_id", "call_size")


def catalog_repair(
    spark: SparkSession,
    location: str,
    *,
    target: str | None = None,
    service: Service | None = None,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Backfill catalog rows for dangling foreign keys, and list the inserted rows.

    Unlike a regular sync, this requests only missing ids, including guest artists. Tracks are
    loaded first so that the artists and albums they reference are repaired in the same run. Without
    a ``service``, the ids are joined to the landed catalog responses.
    """
    inputs = Inputs(spark, location)
    warehouse = open_target(inputs, target)
    before = Warehouse(spark, warehouse.root)
    catalog = open_catalog(inputs, service, policy)

    def find_missing_ids(dimension: Table) -> DataFrame:
        ids = find_dangling_ids(Inputs(spark, warehouse.root), dimension)
        return materialize(ids.select("missing_id").toDF(*dimension.key))

    warehouse.commit(*fetch_missing_tracks(catalog, find_missing_ids(TRACKS)))
    warehouse.commit(
        *fetch_missing_dimensions(
            catalog, {table: find_missing_ids(table) for table in (ARTISTS, ALBUMS)}
        )
    )
    return get_inserted_dimension_rows(before, warehouse)


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database set by ``spark.playledger.export.url``, ``.user`` and ``.password``."""

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"{EXPORT_CONFIG_PREFIX}.{name}", None)

    credentials = {
        name: get_setting(name) for name in ("user", "password") if get_setting(name)
    }
    return Database(get_setting("url"), credentials) if get_setting("url") else None


def database_export(
    spark: SparkSession,
    location: str,
    *,
    database: Database | None = None,
    reentry: ReentryPolicy = ReentryPolicy.DROP,
) -> DataFrame:
    """Sync the five core tables to an external database, and return row counts per table.

    Existing keys are skipped and superseded ranking rows are closed. Dimensions are exported first,
    so a fact never arrives before its catalog rows. Plays without a track go to a separate table,
    because a unique index would allow duplicates of their null keys. ``reentry`` must match the
    policy used by the loads: a history with re-entries has ``valid_from`` in its key.

    If no database is given or configured, a single-process session performs a dry run against an
    in-memory database.
    """
    database = database or get_configured_database(spark)
    if database is None:
        if not is_single_process(spark):
            raise ValueError(
                f"set {EXPORT_CONFIG_PREFIX}.url to a database that all executors reach"
            )
        with trial_database(spark) as dry_run_db:
            return database_export(
                spark, location, database=dry_run_db, reentry=reentry
            )

    inputs = Inputs(spark, location)
    dimensions = {table: inputs.table(table) for table in DIMENSIONS.values()}
    facts = {
        RANKINGS: inputs.table(RANKINGS),
        PLAYS: inputs.track_plays().distinct(),
        UNTRACKED_PLAYS: inputs.all_plays()
        .where(F.col("track_id").isNull())
        .distinct(),
    }

    def export(table_and_df: tuple[Table, DataFrame]) -> tuple:
        table, df = table_and_df
        allows_reentry = (
            table is RANKINGS and ReentryPolicy(reentry) is ReentryPolicy.REOPEN
        )
        key = [*table.key, "valid_from"] if allows_reentry else None
        return table.name, *astuple(export_table(database, table, df, key))

    results_by_phase = [
        run_in_parallel(spark, export, tables.items()) for tables in (dimensions, facts)
    ]
    return EXPORT_REPORT.literal(spark, list(chain(*results_by_phase)))
