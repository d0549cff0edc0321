"""Relationships between tracks, artists and listeners, mined from listening history."""

from playledger.plans.discovery.affinity import (
    artist_association_rules,
    co_played_tracks,
    similar_listeners,
)
from playledger.plans.discovery.flow import next_track_transitions, track_flow_rank

__all__ = [
    "artist_association_rules",
    "co_played_tracks",
    "next_track_transitions",
    "similar_listeners",
    "track_flow_rank",
]
