"""Structured Streaming jobs: continuous loads, pair export and live reports."""

from threadlens.streaming.jobs import (
    HOURLY_COUNTS,
    compact_report,
    read_report,
    read_stream,
    run_to_end,
    start_commenter_scores,
    start_daily_comment_counts,
    start_domain_scores,
    start_hour_scores,
    start_late_comment_counts,
    start_pair_extract,
    start_report,
    start_story_dedup,
)

__all__ = [
    "HOURLY_COUNTS",
    "compact_report", "read_report", "read_stream", "run_to_end", "start_commenter_scores",
    "start_daily_comment_counts", "start_domain_scores", "start_hour_scores",
    "start_late_comment_counts", "start_pair_extract", "start_report", "start_story_dedup",
]
