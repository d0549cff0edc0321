"""Jobs that train a model, save it to the ``target`` warehouse and return its predictions."""

from playledger.plans.models.recommendations import (
    track_recommendations,
    track_session_embeddings,
)
from playledger.plans.models.staying import top_50_stay_prediction
from playledger.plans.models.tracks import (
    track_genre_prediction,
    track_popularity_model,
    track_sound_clusters,
)

__all__ = [
    "top_50_stay_prediction",
    "track_genre_prediction",
    "track_popularity_model",
    "track_recommendations",
    "track_session_embeddings",
    "track_sound_clusters",
]
