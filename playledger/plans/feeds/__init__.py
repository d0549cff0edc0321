"""Feed jobs: ingestion, flattening, validation and detection of missed plays."""

from playledger.plans.feeds.flattening import (
    flatten_albums,
    flatten_artists,
    flatten_audio_features,
    flatten_recent_plays,
    flatten_top_lists,
    flatten_tracks,
    top_list_page,
)
from playledger.plans.feeds.intake import (
    feed_health,
    poll_gaps,
    poll_schedule,
    quarantine_bad_input,
)

__all__ = [
    "feed_health",
    "flatten_albums",
    "flatten_artists",
    "flatten_audio_features",
    "flatten_recent_plays",
    "flatten_top_lists",
    "flatten_tracks",
    "poll_gaps",
    "poll_schedule",
    "quarantine_bad_input",
    "top_list_page",
]
