"""Token and blank handling shared by the text jobs.

A token is a maximal run of characters other than the six ASCII blanks: space, tab,
line feed, carriage return, form feed and vertical tab. Everything else, including
other Unicode spaces, punctuation and case, belongs to the token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII blank characters: space, tab, LF, CR, form feed, vertical tab.
BLANKS = " \t\n\r\f\x0b"
BLANK_CLASS = "[ \\t\\n\\r\\f\\x0B]"
BLANK_RUN = BLANK_CLASS + "+"
TOKEN_PATTERN = "[^ \\t\\n\\r\\f\\x0B]+"


def tokens(col: str | Column) -> Column:
    """Array of the tokens of a text column, in order (empty for a blank line)."""
    return F.array_remove(F.split(F.col(col) if isinstance(col, str) else col, BLANK_RUN), "")


def strip_blanks(col: str | Column) -> Column:
    """Remove the six ASCII blanks at both ends of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{BLANK_RUN}|{BLANK_RUN}\\z", "")
