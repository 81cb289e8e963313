"""DataFrame-to-DataFrame operators built from Spark's built-in expressions."""

from citysift.operators.aggregates import (
    bin_summaries,
    count_by_predicate,
    dedup_max,
    estimate_pi,
    finish_histogram,
    group_concat,
    in_unit_circle,
    last_per_key,
    latest_of,
    log_histogram,
    merge_summaries,
    profile_counters,
    sort_bins,
    summary_stats,
)
from citysift.operators.filters import names_differ, non_empty
from citysift.operators.deliveries import deliveries, exclude_deliveries, latest_deliveries, only_deliveries
from citysift.operators.joins import (
    join_asof_prior,
    join_lookup,
    join_one_per_key,
    latest_lookup,
    union_tagged,
)
from citysift.operators.ordering import (
    check_k,
    first_k,
    forward_fill,
    rank_within_groups,
    sort_within_groups,
    top_k,
    top_k_per_group,
)
from citysift.operators.sizing import broadcast_if_bounded, is_bounded

__all__ = [
    "bin_summaries",
    "broadcast_if_bounded",
    "check_k",
    "count_by_predicate",
    "dedup_max",
    "deliveries",
    "estimate_pi",
    "exclude_deliveries",
    "finish_histogram",
    "first_k",
    "forward_fill",
    "group_concat",
    "in_unit_circle",
    "is_bounded",
    "join_asof_prior",
    "join_lookup",
    "join_one_per_key",
    "last_per_key",
    "latest_deliveries",
    "latest_lookup",
    "latest_of",
    "log_histogram",
    "merge_summaries",
    "names_differ",
    "non_empty",
    "only_deliveries",
    "profile_counters",
    "rank_within_groups",
    "sort_bins",
    "sort_within_groups",
    "summary_stats",
    "top_k",
    "top_k_per_group",
    "union_tagged",
]
