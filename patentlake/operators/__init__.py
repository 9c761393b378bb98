"""Generic DataFrame operators with no patent-specific names."""

from patentlake.operators.counting import group_count, paired_counts
from patentlake.operators.ranking import latest_per_key, top_k_per_group

__all__ = ["group_count", "latest_per_key", "paired_counts", "top_k_per_group"]
