"""Sources and sinks: warehouse tables, JSON Lines extracts, reports."""

from threadlens.sources.extracts import (
    load_pair_extract,
    load_story_extract,
    parse_lines,
    quarantine_extract_lines,
    read_extract_lines,
    read_jsonl,
)
from threadlens.sources.sinks import (
    number_rows,
    with_batches,
    write_jsonl,
    write_jsonl_batches,
    write_report,
)
from threadlens.sources.tables import conform, read_comments, read_lines, read_stories, scan_table

__all__ = [
    "conform", "load_pair_extract", "load_story_extract", "number_rows", "parse_lines",
    "quarantine_extract_lines", "read_comments", "read_extract_lines", "read_jsonl", "read_lines", "read_stories",
    "scan_table", "with_batches", "write_jsonl", "write_jsonl_batches", "write_report",
]
