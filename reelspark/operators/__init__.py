"""General DataFrame operators. They take column names and thresholds and know nothing of films."""

from reelspark.operators.dedupe import dedupe_by_key, drop_orphans, latest_rows, null_if_before, null_outside_range
from reelspark.operators.levels import fitted_sums
from reelspark.operators.ranking import global_position, quantile_by_place, smallest_k_per_group, top_k_per_group, with_place
from reelspark.operators.quality import duplicate_key_count, orphan_count, null_profile

__all__ = [
    "dedupe_by_key",
    "drop_orphans",
    "latest_rows",
    "null_if_before",
    "null_outside_range",
    "fitted_sums",
    "global_position",
    "quantile_by_place",
    "with_place",
    "smallest_k_per_group",
    "top_k_per_group",
    "duplicate_key_count",
    "orphan_count",
    "null_profile",
]
