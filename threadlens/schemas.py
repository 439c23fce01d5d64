"""Declared schemas of the forum tables, extracts and reports.

Every field is nullable: the warehouse tables carry nulls in every column but
``id``, and the extract files may omit any key.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()
_TS = T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


STORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _LONG),
    ("by", _STR),
    ("score", _LONG),
    ("time", _LONG),
    ("time_ts", _TS),
    ("title", _STR),
    ("url", _STR),
    ("text", _STR),
    ("deleted", _BOOL),
    ("dead", _BOOL),
    ("descendants", _LONG),
    ("author", _STR),
]

COMMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _LONG),
    ("by", _STR),
    ("ranking", _LONG),
    ("time", _LONG),
    ("time_ts", _TS),
    ("text", _STR),
    ("parent", _LONG),
    ("deleted", _BOOL),
    ("dead", _BOOL),
    ("author", _STR),
]

STORIES = _struct(STORY_FIELDS)
COMMENTS = _struct(COMMENT_FIELDS)

# Comment columns that collide with a story column get this suffix in pairs.
PAIR_SUFFIX = "_1"
STORY_NAMES = [name for name, _ in STORY_FIELDS]
COMMENT_NAMES = [name for name, _ in COMMENT_FIELDS]
COMMENT_RENAMES = {
    name: (name + PAIR_SUFFIX if name in STORY_NAMES else name) for name in COMMENT_NAMES
}
PAIRS = _struct(STORY_FIELDS + [(COMMENT_RENAMES[n], t) for n, t in COMMENT_FIELDS])

# Extract files never carry the timestamp columns.
STORY_EXTRACT = _struct([f for f in STORY_FIELDS if f[0] != "time_ts"])
PAIR_EXTRACT = _struct([(f.name, f.dataType) for f in PAIRS.fields
                        if f.name not in ("time_ts", "time_ts" + PAIR_SUFFIX)])

ITEM_FIELDS: list[tuple[str, T.DataType]] = [
    ("type", _STR),
    ("id", _LONG),
    ("by", _STR),
    ("score", _LONG),
    ("time", _LONG),
    ("time_ts", _TS),
    ("title", _STR),
    ("url", _STR),
    ("text", _STR),
    ("parent", _LONG),
    ("deleted", _BOOL),
    ("dead", _BOOL),
    ("descendants", _LONG),
    ("author", _STR),
]
ITEMS = _struct(ITEM_FIELDS)

# Statistics columns every score report ends with.
STAT_NAMES = ["mean", "variance", "max", "min", "count"]
STAT_FIELDS: list[tuple[str, T.DataType]] = [
    ("mean", T.DoubleType()),
    ("variance", T.DoubleType()),
    ("max", _LONG),
    ("min", _LONG),
    ("count", _LONG),
]

# Stacked output of the report suites.
SUITE = _struct([("report", _STR), ("key", _STR)] + STAT_FIELDS)

# Raw lines of extract files as they are delivered.
LINES = _struct([("file", _STR), ("line_no", _LONG), ("line", _STR)])


def report_schema(keys: list[tuple[str, T.DataType]]) -> T.StructType:
    """Schema of a report keyed by ``keys``, followed by the five statistics."""
    return _struct(keys + STAT_FIELDS)
