"""Domain-free DataFrame operators that take column names."""

from pitwall.operators.grouping import arg_max, arg_min, keep_first
from pitwall.operators.merge import upsert
from pitwall.operators.pairs import pairs_within_group
from pitwall.operators.ranking import competition_ranks, mid_rank_percentile, ordinal_rank
from pitwall.operators.stats import (
    add_zscores,
    count_distinct_with_null,
    duration_mean,
    duration_median,
    duration_stddev,
    duration_sum,
    exact_sum,
)

__all__ = [
    "add_zscores",
    "arg_max",
    "arg_min",
    "competition_ranks",
    "count_distinct_with_null",
    "duration_mean",
    "duration_median",
    "duration_stddev",
    "duration_sum",
    "exact_sum",
    "keep_first",
    "mid_rank_percentile",
    "ordinal_rank",
    "pairs_within_group",
    "upsert",
]
