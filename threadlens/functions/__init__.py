"""Column functions: tokens, domains, score ranges and calendar parts."""

from threadlens.functions.buckets import BUCKET_LABELS, SCORE_EDGES, score_bucket, with_score_bucket
from threadlens.functions.calendar import calendar_parts, with_calendar
from threadlens.functions.links import DOMAIN_PATTERN, domain, keep_http_links, with_domain
from threadlens.functions.text import (
    SEPARATOR,
    default_stop_words,
    distinct_tokens,
    drop_stop_words,
    explode_trigrams,
    explode_words,
    normalized,
    text_trigrams,
    tokens,
    trigrams,
    with_tokens,
)

__all__ = [
    "BUCKET_LABELS", "DOMAIN_PATTERN", "SCORE_EDGES", "SEPARATOR", "calendar_parts",
    "default_stop_words", "distinct_tokens", "domain", "drop_stop_words", "explode_trigrams",
    "explode_words", "keep_http_links", "normalized", "score_bucket", "text_trigrams",
    "tokens", "trigrams", "with_calendar", "with_domain", "with_score_bucket", "with_tokens",
]
