"""Jobs over the track, artist and album dimensions: credits, data quality and audio features."""

from playledger.plans.catalog.credits import (
    album_artists,
    artist_collaboration_distance,
    artist_collaboration_groups,
    track_artist_bridge,
)
from playledger.plans.catalog.quality import (
    album_artist_check,
    catalog_drift,
    duplicate_recordings,
    missing_dimension_keys,
)
from playledger.plans.catalog.sound import (
    audio_feature_correlations,
    similar_sounding_tracks,
)

__all__ = [
    "album_artist_check",
    "album_artists",
    "artist_collaboration_distance",
    "artist_collaboration_groups",
    "audio_feature_correlations",
    "catalog_drift",
    "duplicate_recordings",
    "missing_dimension_keys",
    "similar_sounding_tracks",
    "track_artist_bridge",
]
