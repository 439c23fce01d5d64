"""Parsing JSON Lines extract files against a declared schema.

Each line is parsed once into Spark's semi-structured VARIANT value.  A line
is valid when it is one JSON object and each declared key that is present
holds null or a value of its declared kind: an integer number, a string, or
true/false.  A quoted number, a fraction, a truncated object, an empty line
or a progress message makes the line invalid.  Missing keys read as null and
undeclared keys (such as ``kids``) are ignored.

Valid lines become typed rows; invalid lines are kept verbatim, with their
file and line number, in a quarantine table.  Parsing is a per-row
projection: no shuffle, nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.schemas import PAIR_EXTRACT, STORY_EXTRACT

# Variant type names accepted for each declared Spark type.
_KIND_OF = {
    T.LongType(): ("BIGINT", "bigint"),
    T.StringType(): ("STRING", "string"),
    T.BooleanType(): ("BOOLEAN", "boolean"),
}
_OBJECT_LINE = r"^\s*\{[\s\S]*\}\s*$"


def _json_path(key: str) -> str:
    if not key.replace("_", "").isalnum():
        raise ValueError(f"unsupported key name: {key!r}")
    return "$." + key


def _field_type(key: str) -> Column:
    """Type name of the value under ``key`` in the parsed line ``_v`` (null when absent)."""
    return F.expr("schema_of_variant(variant_get(_v, '{}'))".format(_json_path(key)))


def _validity(schema: T.StructType) -> Column:
    # Parsing stops after the first value; only a single one also parses inside a list and an object.
    checks = [F.col("_v").isNotNull(), F.col("line").rlike(_OBJECT_LINE),
              F.expr("try_parse_json('[' || line || ']')").isNotNull(),
              F.expr("""try_parse_json('{"v":' || line || '}')""").isNotNull()]
    for field in schema.fields:
        expected, _ = _KIND_OF[field.dataType]
        kind = _field_type(field.name)
        checks.append(kind.isNull() | kind.isin("VOID", expected))
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    return F.coalesce(valid, F.lit(False))


def _typed_fields(schema: T.StructType) -> list[Column]:
    cols = []
    for field in schema.fields:
        _, sql_type = _KIND_OF[field.dataType]
        cols.append(F.expr("variant_get(_v, '{}', '{}')".format(_json_path(field.name), sql_type))
                    .alias(field.name))
    return cols


def batch_number(file: str | Column = "file") -> Column:
    """N of a file name ending ``batch_N.txt``, else null."""
    c = F.col(file) if isinstance(file, str) else file
    digits = F.regexp_extract(c, r"batch_(\d+)\.txt$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def classify_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with a parsed variant ``_v`` and a ``_valid`` flag."""
    return (lines
            .withColumn("_v", F.expr("try_parse_json(line)"))
            .withColumn("_valid", _validity(schema)))


def parse_lines(lines: DataFrame, schema: T.StructType, with_batch: bool = False) -> DataFrame:
    """Typed rows ``file, line_no[, batch]`` plus the declared fields, for valid lines only."""
    classified = classify_lines(lines, schema).where(F.col("_valid"))
    extra = [batch_number("file").alias("batch")] if with_batch else []
    return classified.select("file", "line_no", *extra, *_typed_fields(schema))


def invalid_lines(lines: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """The lines ``parse_lines`` rejects, verbatim, tagged with ``source``."""
    classified = classify_lines(lines, schema).where(~F.col("_valid"))
    return classified.select(F.lit(source).alias("source"), "file", "line_no", "line")


def sorted_lines(lines: DataFrame, schema: T.StructType, with_batch: bool = False) -> DataFrame:
    """Every line parsed once: the columns of :func:`parse_lines`, and ``invalid_line``.

    That holds a rejected line verbatim, whose fields are null, and is null for valid lines.
    """
    classified = classify_lines(lines, schema).withColumn("_v", F.when(F.col("_valid"), F.col("_v")))
    extra = [batch_number("file").alias("batch")] if with_batch else []
    return classified.select("file", "line_no", *extra, *_typed_fields(schema),
                             F.when(~F.col("_valid"), F.coalesce("line", F.lit(""))).alias("invalid_line"))


def load_story_extract(lines: DataFrame) -> DataFrame:
    """Typed story rows of valid story extract lines."""
    return parse_lines(lines, STORY_EXTRACT)


def load_pair_extract(lines: DataFrame) -> DataFrame:
    """Typed pair rows of valid pair export lines, with their batch number."""
    return parse_lines(lines, PAIR_EXTRACT, with_batch=True)


def quarantine_extract_lines(story_lines: DataFrame, pair_lines: DataFrame) -> DataFrame:
    """Invalid lines of both extract tables, kept verbatim."""
    return invalid_lines(story_lines, STORY_EXTRACT, "story_lines").unionByName(
        invalid_lines(pair_lines, PAIR_EXTRACT, "pair_lines"))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files that are known to be well formed; a bad line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_extract_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines ``file, line_no, line`` of the text files under ``path``, numbered per file.

    Files are read split by split in parallel, never whole in one task.  Each
    row's position inside its split comes from its running row id; the lines
    of earlier splits of the same file (one count per split, a table as small
    as the number of splits) give the offset.  ``file`` is the path relative
    to ``path``.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_start"),
                   F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_row")))
    splits = raw.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_lines"),
                                                F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_start", "_first",
                            F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["_path", "_start"])
    root = path.rstrip("/") + "/"
    relative = F.regexp_replace(F.col("_path"), "^.*?" + _quote_regex(root), "")
    return numbered.select(
        relative.alias("file"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long").alias("line_no"),
        "line")


def _quote_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)
