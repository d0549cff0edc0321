"""Read-only views of individual load steps, for dry runs and tracing row lineage."""

from playledger.plans.steps.catalog import (
    album_track_lists,
    described_catalog,
    lead_and_guest_artists,
    lookup_albums,
    lookup_artists,
    lookup_audio_features,
    lookup_tracks,
    release_date_readings,
    track_length_counts,
    track_song_keys,
    wanted_track_ids,
    winning_descriptions,
)
from playledger.plans.steps.plays import (
    latest_plays,
    pending_plays,
    play_time_readings,
    plays_by_second,
    plays_by_wall_clock,
    response_inventory,
)
from playledger.plans.steps.rankings import (
    current_rankings,
    history_after_snapshot,
    latest_top_tracks,
    named_history,
    rank_coverage,
    rows_to_close,
    rows_to_open,
    staged_snapshot,
    stamped_entries,
)

__all__ = [
    "album_track_lists",
    "current_rankings",
    "described_catalog",
    "history_after_snapshot",
    "latest_plays",
    "latest_top_tracks",
    "lead_and_guest_artists",
    "lookup_albums",
    "lookup_artists",
    "lookup_audio_features",
    "lookup_tracks",
    "named_history",
    "pending_plays",
    "play_time_readings",
    "plays_by_second",
    "plays_by_wall_clock",
    "rank_coverage",
    "release_date_readings",
    "response_inventory",
    "rows_to_close",
    "rows_to_open",
    "staged_snapshot",
    "stamped_entries",
    "track_length_counts",
    "track_song_keys",
    "wanted_track_ids",
    "winning_descriptions",
]
