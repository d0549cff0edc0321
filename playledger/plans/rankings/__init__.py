"""Reports over the top lists and their history."""

from playledger.plans.rankings.changes import (
    chart_tenure,
    previous_ranks,
    rank_movements,
    ranking_as_of,
    ranking_history_audit,
    time_range_comparison,
)
from playledger.plans.rankings.charts import (
    global_weekly_chart,
    plays_with_rank,
    top_lists_from_plays,
)
from playledger.plans.rankings.report import (
    play_history_report,
    song_key_breakdown,
    top_50_audio_profile,
    top_50_report,
)

__all__ = [
    "chart_tenure",
    "global_weekly_chart",
    "play_history_report",
    "plays_with_rank",
    "previous_ranks",
    "rank_movements",
    "ranking_as_of",
    "ranking_history_audit",
    "song_key_breakdown",
    "time_range_comparison",
    "top_50_audio_profile",
    "top_50_report",
    "top_lists_from_plays",
]
