"""Table helpers with no ride-specific names: rank ends, medians, shares, folds."""

from ridepulse.operators.medians import lower_medians
from ridepulse.operators.ranking import group_extremes, mark_rank_ends, top_per_group
from ridepulse.operators.runs import longest_runs
from ridepulse.operators.shares import grand_total, share_of_group

__all__ = [
    "group_extremes", "longest_runs", "lower_medians", "mark_rank_ends", "top_per_group",
    "grand_total", "share_of_group",
]
