"""DataFrame operators: cleaning, sampling, joins, statistics and thread walking."""

from threadlens.operators.cleaning import (
    clean_comments,
    clean_stories,
    dedupe_by_id,
    drop_contentless,
    drop_dead,
    drop_placeholder,
    drop_timestamps,
    keep_nonempty,
    live_titled,
)
from threadlens.operators.sampling import hash32, passes, sample_blocks, sample_rows
from threadlens.operators.stats import (
    group_mean,
    group_stats,
    order_by_count,
    order_by_mean,
    preview,
    top_n_per_group,
)
from threadlens.operators.threads import (
    comments_as_items,
    comments_on,
    join_comments,
    stories_as_items,
    union_items,
)
from threadlens.operators.trees import resolve_roots

__all__ = [
    "clean_comments", "clean_stories", "comments_as_items", "comments_on", "dedupe_by_id",
    "drop_contentless", "drop_dead", "drop_placeholder", "drop_timestamps", "group_mean",
    "group_stats", "hash32", "join_comments", "keep_nonempty", "live_titled", "order_by_count",
    "order_by_mean", "passes", "preview", "resolve_roots", "sample_blocks", "sample_rows",
    "stories_as_items", "top_n_per_group", "union_items",
]
