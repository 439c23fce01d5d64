"""Link domains of story urls.

A domain is not a URL host: the rule skips an optional ``http://`` or
``https://``, then one lower-case ``www.``, and keeps everything up to the
first ``:``, ``/``, ``?`` or newline.  Case is kept, ``#`` fragments stay in,
and user info ends at its ``:``.  Where the remainder would be empty the
optional parts are given back (``http://`` gives ``http``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Domain rule: optional scheme, optional "www.", then the domain up to : / ? or newline.
DOMAIN_PATTERN = r"^(?:https?://)?(?:www\.)?([^:/\n?]+)"


def domain(url: str | Column) -> Column:
    """Domain of a url by the rule above ('' only when nothing matches)."""
    c = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(c, DOMAIN_PATTERN, 1)


def keep_http_links(df: DataFrame, column: str = "url") -> DataFrame:
    """Keep rows whose url is not null and starts with lower-case ``http``."""
    return df.where(F.col(column).startswith("http"))


def with_domain(df: DataFrame, column: str = "url", out: str = "domain") -> DataFrame:
    """Keep http(s) links and add their domain."""
    return keep_http_links(df, column).withColumn(out, domain(column))
