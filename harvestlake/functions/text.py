"""String helpers built from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's whitespace class: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "[ \\t\\n\\x0B\\f\\r]"


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing white space, tabs and line breaks included.

    Spark's ``trim`` removes only spaces; exported files pad with tabs too.
    """
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def first_word(c: Column) -> Column:
    """The first white-space-delimited word, or '' when there is none."""
    return F.regexp_extract(c, "[^ \\t\\n\\x0B\\f\\r]+", 0)


def whole_number(c: Column, dtype: str = "int") -> Column:
    """A string holding an optionally signed run of ASCII digits, as a number.

    Anything else (decimals, text, overflow) gives null. ``try_cast`` alone
    would accept surrounding spaces and decimal points.
    """
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast(dtype))


def null_as_text(c: Column) -> Column:
    """Render a value the way Java's string concatenation does: null as 'null'."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def escape_line_breaks(c: Column) -> Column:
    """Escape backslashes, CR and LF so a value fits on one text line."""
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.replace(escaped, F.lit("\n"), F.lit("\\n"))


def unescape_line_breaks(c: Column) -> Column:
    """Undo :func:`escape_line_breaks`.

    The text is cut at escaped backslashes first, so one followed by the letter
    n is not mistaken for a line break.
    """
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(c, r"\\\\"), breaks), "\\")
