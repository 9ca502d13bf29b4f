"""Regular-expression readers for flat HTML tables.

Saved market pages hold one flat table. Rows and cells are found with
non-greedy patterns over the whole page text, so line breaks never matter and
no per-row Python runs. Nested tables and ``rowspan`` are outside this reader.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One table row: an opening <tr> (any case, attributes allowed) up to the next </tr>.
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
# One cell: <td> or <th> (any case, attributes allowed) up to its closing tag.
CELL_PATTERN = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
# A header cell opens with <th>.
HEADER_CELL_PATTERN = r"(?i)<th\b"


def element_pattern(tags: tuple[str, ...]) -> str:
    """Pattern for the inner HTML of elements with any of ``tags`` (any case, attributes allowed)."""
    names = "|".join(re.escape(t) for t in tags)
    return rf"(?is)<(?:{names})\b[^>]*>(.*?)</(?:{names})\s*>"


# Character references decoded in cell text, '&amp;' last so '&amp;lt;' stays '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def table_rows(html: Column, row_tags: tuple[str, ...] = ("tr",)) -> Column:
    """Array of the inner HTML of every row element, in page order."""
    pattern = ROW_PATTERN if row_tags == ("tr",) else element_pattern(row_tags)
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def clean_cell(text: Column) -> Column:
    """Plain text of a cell: tags removed, entities decoded, white space collapsed.

    Empty text becomes null.
    """
    out = F.regexp_replace(text, "<[^>]*>", "")
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    out = F.trim(F.regexp_replace(out, "\\s+", " "))
    return F.when(out != "", out)


def row_cells(row_html: Column, cell_tags: tuple[str, ...] = ("td", "th")) -> Column:
    """Array of cleaned cell texts of one row."""
    pattern = CELL_PATTERN if set(cell_tags) == {"td", "th"} else element_pattern(cell_tags)
    return F.transform(F.regexp_extract_all(row_html, F.lit(pattern), 1), clean_cell)


def is_header_row(row_html: Column) -> Column:
    """Whether a row holds at least one header (``<th>``) cell."""
    return row_html.rlike(HEADER_CELL_PATTERN)


# A price: ASCII digits with at most one dot.
PRICE_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Dates in price tables read like '18 Mar 2019'.
PRICE_DATE_FORMAT = "dd MMM yyyy"


def price_value(cell: Column) -> Column:
    """A price cell as a double, or null ('NR', '1,234', empty)."""
    return F.when(cell.rlike(PRICE_PATTERN), cell.try_cast("double"))


def price_date(cell: Column, fmt: str = PRICE_DATE_FORMAT) -> Column:
    """A date cell as a date, or null when it is not a real date in that format.

    The text must have the format's shape: date parsing alone would take a sign
    or further digits in the year.
    """
    def shape(run: re.Match) -> str:
        letters = len(run[0])
        return "[A-Za-z]+" if run[0].startswith("MMM") else f"[0-9]{{{letters}}}" if letters > 1 else "[0-9]{1,2}"

    pattern = re.sub(r"([A-Za-z])\1*", shape, fmt.replace(".", "[.]"))
    return F.when(cell.rlike(rf"^{pattern}\z"), F.try_to_date(cell, fmt))
