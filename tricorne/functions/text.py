"""Column expressions for parsing and formatting edge-list lines.

Tokens are separated by ASCII whitespace, which is what ``\\s`` matches in a Java regex. A line is an edge if its
first two tokens are decimal integers that fit in 64 bits; further tokens are ignored. The quantifiers are possessive,
so matching runs in linear time even on very long lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

EDGE_STATUS = "edge"
MALFORMED_STATUSES = ("one_token", "not_integer", "out_of_range")

_NEXT_INTEGER_PATTERN = r"\G\s*+([+-]?[0-9]++)(?!\S)"
_BLANK_LINE_PATTERN = r"\A\s*+\z"
_COMMENT_PATTERN = r"\A\s*+#"
_ONE_TOKEN_PATTERN = r"\A\s*+\S++\s*+\z"
_INDENT_PATTERN = r"\A\s"
_BYTE_ORDER_MARK = "\ufeff"


def extract_leading_integers(line: Column) -> Column:
    """Return the tokens before the first one that is not a decimal integer, as an array of strings."""
    return regexp_extract_all(line, lit(_NEXT_INTEGER_PATTERN), 1)


def parse_endpoints(integers: Column) -> tuple[Column, Column]:
    """Parse the two vertex ids from ``extract_leading_integers`` output. The line is an edge if neither is null."""
    return get(integers, 0).try_cast("bigint"), get(integers, 1).try_cast("bigint")


def classify_line(line: Column, src: Column, dst: Column) -> Column:
    """Classify a line as ``edge``, ``blank``, ``comment`` or one of ``MALFORMED_STATUSES``.

    ``src`` and ``dst`` are the line's ``parse_endpoints`` output.
    """
    return (
        when(src.isNotNull() & dst.isNotNull(), EDGE_STATUS)
        .when(line.isNull() | line.rlike(_BLANK_LINE_PATTERN), "blank")
        .when(line.rlike(_COMMENT_PATTERN), "comment")
        .when(line.rlike(_ONE_TOKEN_PATTERN), "one_token")
        .when(size(extract_leading_integers(line)) >= 2, "out_of_range")
        .otherwise("not_integer")
    )


def is_strict_edge(line: Column, src: Column, dst: Column) -> Column:
    """Check whether a strict parser (no indentation, comments or blank lines) would accept the line. Never null."""
    return src.isNotNull() & dst.isNotNull() & ~line.rlike(_INDENT_PATTERN)


def format_edge(src: Column, dst: Column) -> Column:
    """Format an edge as two decimal ids separated by a space."""
    return concat_ws(" ", src, dst)


def sanitize_line(text: Column) -> Column:
    """Sanitize a string so it round-trips through a text file as a single line with the same tokens.

    Line feeds would split the line, and file readers strip a byte order mark at the start of a file.
    """
    line = replace(coalesce(text, lit("")), lit("\n"), lit(" "))
    return when(line.startswith(_BYTE_ORDER_MARK), concat(lit(" "), line)).otherwise(
        line
    )
