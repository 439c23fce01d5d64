"""Oracle SQL for DuckDB, used to test the Spark plans.

Each ``NAME.sql`` states in plain SQL what the query ``NAME`` returns over
tables registered under their own names (``stories``, ``comments``,
``story_lines``, ``pair_lines``).  Shared pieces are written once and
substituted: ``{{name}}`` inserts ``name.sql`` as a subquery,
``{{tokens(expr)}}`` and ``{{trigrams(expr)}}`` the tokenizer (``{{runs_of(col)}}``
gives the trigrams of a token-list column),
``{{stats}}`` the five statistics of a column ``value`` and
``{{stop_words}}`` the stop-word list.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

from threadlens.functions.text import default_stop_words

_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")

STATS = (
    "sum(value)::DOUBLE / count(value) AS mean, "
    "((count(value)::HUGEINT * sum(value::HUGEINT * value) - sum(value)::HUGEINT * sum(value)::HUGEINT)"
    "::DOUBLE / (count(value)::DOUBLE * count(value))) AS variance, "
    "max(value)::BIGINT AS max, min(value)::BIGINT AS min, count(value)::BIGINT AS count"
)


def _tokens(expr: str) -> str:
    # Separators become spaces; then the two full case mappings DuckDB's lower()
    # lacks are applied first: capital I with dot above becomes i + U+0307, and a
    # capital sigma ending a cased word becomes the final sigma.
    spaced = f"regexp_replace({expr}, '[^\\p{{L}}\\p{{Nl}}\\p{{No}}_]+', ' ', 'g')"
    dotted = f"replace({spaced}, '\u0130', 'i\u0307')"
    final = (f"regexp_replace({dotted}, '([\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}])\u03a3([^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]|$)', "
             f"'\\1\u03c2\\2', 'g')")
    return f"list_filter(string_split(lower({final}), ' '), lambda x: x <> '')"


def _trigrams(expr: str) -> str:
    return _runs_of(_tokens(expr))


def _runs_of(t: str) -> str:
    """Trigrams of a token list; pass a column so the list is not recomputed."""
    return (f"(CASE WHEN len({t}) >= 3 THEN list_transform(range(1, len({t}) - 1), "
            f"lambda i: ({t})[i] || ' ' || ({t})[i + 1] || ' ' || ({t})[i + 2]) ELSE [] END)")


def _passes(args: str) -> str:
    key, fraction, salt = [a.strip() for a in args.split(",")]
    limit = int(float(fraction) * 2**32)
    return (f"(('0x' || substr(md5('{salt}:' || ({key})::VARCHAR), 1, 8))::BIGINT < {limit})")


def _json_fields(args: str) -> str:
    kind = args.strip()
    keys = _STORY_KEYS if kind == "story" else _STORY_KEYS + _COMMENT_KEYS
    checks = []
    for key, kind_ in keys:
        allowed = {"int": "('BIGINT', 'UBIGINT')", "str": "('VARCHAR')", "bool": "('BOOLEAN')"}[kind_]
        checks.append(f"coalesce(json_type(line, '$.{key}') IN ('NULL', {allowed[1:-1]}), true)")
    shape = "json_valid(line) AND regexp_matches(line, '^\\s*\\{[\\s\\S]*\\}\\s*$')"
    return f"(CASE WHEN {shape} THEN ({' AND '.join(checks)}) ELSE false END)"


def _json_values(args: str) -> str:
    kind = args.strip()
    keys = _STORY_KEYS if kind == "story" else _STORY_KEYS + _COMMENT_KEYS
    cast = {"int": "BIGINT", "str": "VARCHAR", "bool": "BOOLEAN"}
    cols = []
    for key, kind_ in keys:
        value = f"json_extract_string(line, '$.{key}')"
        if kind_ != "str":
            value = f"({value})::{cast[kind_]}"
        cols.append(f"(CASE WHEN json_valid(line) THEN {value} END) AS \"{key}\"")
    return ", ".join(cols)


_STORY_KEYS = [("id", "int"), ("by", "str"), ("score", "int"), ("time", "int"), ("title", "str"),
               ("url", "str"), ("text", "str"), ("deleted", "bool"), ("dead", "bool"),
               ("descendants", "int"), ("author", "str")]
_COMMENT_KEYS = [("id_1", "int"), ("by_1", "str"), ("ranking", "int"), ("time_1", "int"),
                 ("text_1", "str"), ("parent", "int"), ("deleted_1", "bool"), ("dead_1", "bool"),
                 ("author_1", "str")]


def _stop_words() -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in default_stop_words()) + "]"


@lru_cache(maxsize=None)
def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")


def has_sql(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def sql_text(name: str) -> str:
    """The oracle SQL of query ``name`` with every placeholder expanded."""

    def expand(match: re.Match) -> str:
        key, arg = match.group(1), match.group(2)
        if key == "tokens":
            return _tokens(arg)
        if key == "trigrams":
            return _trigrams(arg)
        if key == "runs_of":
            return _runs_of(arg)
        if key == "stats":
            return STATS
        if key == "stop_words":
            return _stop_words()
        if key == "passes":
            return _passes(arg)
        if key == "json_valid":
            return _json_fields(arg)
        if key == "json_values":
            return _json_values(arg)
        return "(" + sql_text(key).strip().rstrip(";") + ")"

    return _PLACEHOLDER.sub(expand, _raw(name))
