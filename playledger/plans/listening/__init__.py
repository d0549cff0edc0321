"""Reports over the play log.

Unless a job states otherwise, every row with a track id counts as one play, including duplicates.
"""

from playledger.plans.listening.habits import (
    listener_daily_activity,
    listener_retention,
    listening_clock,
    listening_sessions,
)
from playledger.plans.listening.reception import (
    album_completion,
    track_skip_rates,
    trending_tracks,
)
from playledger.plans.listening.summaries import (
    approx_artist_reach,
    approx_feature_quantiles,
    approx_heavy_tracks,
)
from playledger.plans.listening.tastes import (
    listener_genre_mix,
    listener_year_review,
    monthly_discovery,
)

__all__ = [
    "album_completion",
    "approx_artist_reach",
    "approx_feature_quantiles",
    "approx_heavy_tracks",
    "listener_daily_activity",
    "listener_genre_mix",
    "listener_retention",
    "listener_year_review",
    "listening_clock",
    "listening_sessions",
    "monthly_discovery",
    "track_skip_rates",
    "trending_tracks",
]
