"""File sources and sinks for review data.

Readers take a path (file, folder or glob) and return DataFrames; writers
take a DataFrame and a destination folder.  Writes are distributed: every
task writes its own part file unless one file is explicitly asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_jsonl(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read plain or gzipped JSON lines.

    With a schema the reader does no inference pass.  Without one the schema
    is inferred, and malformed lines are kept in ``_corrupt_record``.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``value`` row per line."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write CSV with a header.

    Outer white space is kept and quotes are escaped by doubling, so text
    with tabs, new lines and quotes reads back unchanged with ``multiLine``.
    ``single_file`` gathers the rows into one part file after the work has
    run in parallel (a final single-task write, not a single-task plan).
    """
    if single_file:
        df = df.repartition(1)
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write whole rows as JSON lines; NULL fields are omitted."""
    df.write.mode(mode).json(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as text lines."""
    if len(df.columns) != 1:
        raise ValueError(f"write_text needs exactly one string column, got {df.columns}")
    df.write.mode(mode).text(path)


# Characters Python's repr() escapes: Unicode categories Cc, Cf, Cs, Co, Cn,
# Zl, Zp and Zs (the plain space excepted).
NON_PRINTABLE = r"[\p{Cc}\p{Cf}\p{Cs}\p{Co}\p{Cn}\p{Zl}\p{Zp}[\p{Zs}&&[^ ]]]"


def _escape_non_printable(text):
    """Replace non-printable characters by ``\\xNN``, ``\\uNNNN`` or ``\\UNNNNNNNN``,
    as ``repr`` does; words without such characters are left alone."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)

    def escape(c):
        code = F.ascii(c)
        spelled = (
            F.when(code < 0x100, F.format_string("\\x%02x", code))
            .when(code < 0x10000, F.format_string("\\u%04x", code))
            .otherwise(F.format_string("\\U%08x", code))
        )
        return F.when(c.rlike(NON_PRINTABLE), spelled).otherwise(c)

    return F.when(text.rlike(NON_PRINTABLE), F.array_join(F.transform(chars, escape), "")).otherwise(text)


def python_tuple_literal(word: str = "word", count: str = "count"):
    """Column rendering ``(word, count)`` as a Python tuple literal such as ``('the', 12)``.

    The word is spelled as Python's ``repr`` spells a string: single quotes,
    or double quotes when the word holds a single quote and no double quote;
    backslashes and the enclosing quote are escaped, and non-printable
    characters become ``\\x``, ``\\u`` or ``\\U`` escapes.
    """
    w = F.col(word)
    escaped_bs = _escape_non_printable(F.replace(w, F.lit("\\"), F.lit("\\\\")))
    use_double = w.contains("'") & ~w.contains('"')
    single = F.concat(F.lit("'"), F.replace(escaped_bs, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), escaped_bs, F.lit('"'))
    quoted = F.when(use_double, double).otherwise(single)
    return F.concat(F.lit("("), quoted, F.lit(", "), F.col(count).cast("string"), F.lit(")"))


def write_tuple_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``word, count`` rows as text lines of Python tuple literals."""
    write_text(df.select(python_tuple_literal().alias("value")), path, mode)
