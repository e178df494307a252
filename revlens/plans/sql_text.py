"""SQL fragments (DuckDB dialect) shared by the SQL statements of the jobs' results.

DuckDB's ``lower`` maps the dotted capital I to a plain ``i`` and never
produces the final sigma, while Spark (like Python) applies the Unicode
full case mapping; the fragment below patches both cases.
"""

# Word pattern: runs of characters outside the 29 white-space code points.
WORD_RE = (
    r"[^\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)


def lower_sql(expr: str) -> str:
    """Unicode full lower-case mapping of ``expr`` for the data at hand."""
    return (
        f"regexp_replace(lower(replace({expr}, 'İ', 'i̇')), "
        r"'(\pL)σ([^\pL]|$)', '\1ς\2', 'g')"
    )


def words_sql(expr: str) -> str:
    """List of lower-cased words of ``expr``."""
    return f"regexp_extract_all({lower_sql(expr)}, '{WORD_RE}')"


def word_count_sql(expr: str) -> str:
    """Word count of ``expr``, 0 for NULL."""
    return f"coalesce(len(regexp_extract_all({expr}, '{WORD_RE}')), 0)::BIGINT"


def year_sql(expr: str) -> str:
    """UTC calendar year of epoch milliseconds."""
    return f"year(epoch_ms({expr}))::INTEGER"
