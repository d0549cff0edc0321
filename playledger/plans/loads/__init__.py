"""Jobs that create, load and maintain the warehouse.

Each job takes a ``target`` keyword argument: the warehouse to write to. If omitted, the job creates
a new warehouse in the shared folder, seeded from the tables at ``location``. The source files are
never modified.
"""

from playledger.plans.loads.arrivals import landing_sync
from playledger.plans.loads.dimensions import (
    album_dimension_load,
    artist_dimension_load,
    dimension_key_exists,
    refresh_dimensions,
    track_dimension_load,
    track_dimension_upsert,
)
from playledger.plans.loads.exchange import (
    batched_catalog_lookup,
    catalog_repair,
    database_export,
)
from playledger.plans.loads.history import (
    ranking_history_backfill,
    ranking_history_with_returns,
    ranking_snapshot_merge,
)
from playledger.plans.loads.maintenance import (
    live_report_view,
    play_log_compaction,
    warehouse_compaction,
    warehouse_create,
)
from playledger.plans.loads.sync import (
    recent_plays_load,
    top_tracks_load,
    warehouse_sync,
    warehouse_sync_from_service,
    warehouse_sync_restart,
)

__all__ = [
    "album_dimension_load",
    "artist_dimension_load",
    "batched_catalog_lookup",
    "catalog_repair",
    "database_export",
    "dimension_key_exists",
    "landing_sync",
    "live_report_view",
    "play_log_compaction",
    "ranking_history_backfill",
    "ranking_history_with_returns",
    "ranking_snapshot_merge",
    "recent_plays_load",
    "refresh_dimensions",
    "top_tracks_load",
    "track_dimension_load",
    "track_dimension_upsert",
    "warehouse_compaction",
    "warehouse_create",
    "warehouse_sync",
    "warehouse_sync_from_service",
    "warehouse_sync_restart",
]
