"""Profiling a set of JSON lines whose schema is not known in advance.

One pass: each line is parsed into a map of ``VARIANT`` values, each line
contributes a marker row plus one row per top-level field, and one grouped
aggregate merges the JSON types seen per field (``schema_of_variant_agg``)
next to the line counts.  Only the per-field summary (one row per distinct
field name) is gathered into the final single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import is_blank
from revlens.sources.landing import in_braces, is_one_value, parse_line

CORRUPT_COLUMN = "_corrupt_record"


def spark_type_name(variant_type: Column) -> Column:
    """Spell a merged VARIANT type the way Spark's JSON schema inference does:
    integers as bigint, other numbers as double, conflicting or null-only
    types as string, objects as structs."""
    t = variant_type
    t = F.regexp_replace(t, r"DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE", "double")
    t = F.regexp_replace(t, r"\b(TINYINT|SMALLINT|INT|BIGINT)\b", "bigint")
    t = F.regexp_replace(t, r"\b(VARIANT|VOID|STRING)\b", "string")
    t = F.regexp_replace(t, r"\bBOOLEAN\b", "boolean")
    t = F.regexp_replace(t, r"\bOBJECT<", "struct<")
    t = F.regexp_replace(t, r"\bARRAY<", "array<")
    return F.regexp_replace(t, r"(:|,) ", "$1")


def profile_json_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: ``row_count, column_count, column_names, schema_text``.

    ``row_count`` counts non-blank lines, malformed ones included.  Column
    names are the top-level fields of the lines that are JSON objects, with
    ``_corrupt_record`` when some non-blank line is not one JSON object, all
    sorted by code point.
    """
    value = F.col(value_col)
    # Parse once per line: the parsed forms come out of a one-row generator,
    # so the optimizer cannot copy the parse into each of their uses.
    parsed = lines.select(
        value.alias("__line"),
        F.inline(
            F.array(
                F.struct(
                    F.from_json(value, "map<string,variant>").alias("__fields"),
                    is_one_value(parse_line(value)).alias("__parses"),
                )
            )
        ),
    )
    line, fields = F.col("__line"), F.col("__fields")
    non_blank = ~is_blank(line)
    is_object = fields.isNotNull() & in_braces(line) & F.col("__parses")
    marker = F.struct(
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("variant").alias("val"),
        non_blank.alias("non_blank"),
        (non_blank & ~is_object).alias("corrupt"),
    )
    entries = F.transform(
        F.map_entries(F.when(is_object, fields)),
        lambda e: F.struct(
            e["key"].alias("key"), e["value"].alias("val"), F.lit(False).alias("non_blank"), F.lit(False).alias("corrupt")
        ),
    )
    rows = parsed.select(F.inline(F.concat(F.array(marker), F.coalesce(entries, F.array()))))
    per_field = rows.groupBy("key").agg(
        F.count_if(F.col("non_blank")).alias("lines"),
        F.max(F.col("corrupt")).alias("corrupt"),
        F.schema_of_variant_agg("val").alias("vtype"),
    )
    column = F.when(F.col("key").isNotNull(), F.struct(F.col("key").alias("name"), spark_type_name(F.col("vtype")).alias("type")))
    corrupt = F.when(F.col("key").isNull() & F.col("corrupt"), F.struct(F.lit(CORRUPT_COLUMN).alias("name"), F.lit("string").alias("type")))
    summary = per_field.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("row_count"),
        F.array_sort(F.array_compact(F.concat(F.collect_list(column), F.collect_list(corrupt)))).alias("cols"),
    )
    return summary.select(
        "row_count",
        F.size("cols").cast("int").alias("column_count"),
        F.transform("cols", lambda c: c["name"]).alias("column_names"),
        F.concat(
            F.lit("struct<"),
            F.array_join(F.transform("cols", lambda c: F.concat(c["name"], F.lit(":"), c["type"])), ","),
            F.lit(">"),
        ).alias("schema_text"),
    )
