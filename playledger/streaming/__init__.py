"""Structured Streaming jobs that keep a warehouse up to date as responses land.

Each stream stores its checkpoint in the ``target`` warehouse. When restarted with the same target,
it reads only the files that have landed since the last run.
"""

from playledger.streaming.catalog import stream_dimensions, stream_tracks_with_features
from playledger.streaming.plays import (
    stream_hourly_artist_plays,
    stream_listening_sessions,
    stream_plays,
)
from playledger.streaming.rankings import stream_rankings
from playledger.streaming.sync import stream_warehouse_sync

__all__ = [
    "stream_dimensions",
    "stream_hourly_artist_plays",
    "stream_listening_sessions",
    "stream_plays",
    "stream_rankings",
    "stream_tracks_with_features",
    "stream_warehouse_sync",
]
