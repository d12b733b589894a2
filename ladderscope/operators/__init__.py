"""Generic relational building blocks; none knows anything about the game."""
from ladderscope.operators.dedup import latest_per_bucket, latest_per_key
from ladderscope.operators.joins import day_band, interval_days, previous_period_join
from ladderscope.operators.ranking import numbered, top_k_per_group
from ladderscope.operators.reshape import mirror_sides, unpivot_present
from ladderscope.operators.windows import counter_delta, pool_share

__all__ = [
    "counter_delta",
    "day_band",
    "interval_days",
    "latest_per_bucket",
    "latest_per_key",
    "mirror_sides",
    "numbered",
    "pool_share",
    "previous_period_join",
    "top_k_per_group",
    "unpivot_present",
]
