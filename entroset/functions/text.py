"""Text expressions: normalisation, splitting and token extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as cleaning understands it: space, tab, line feed,
# vertical tab, form feed and carriage return (Java regex escapes).
ASCII_SPACE_CLASS = " \\t\\n\\x0B\\f\\r"
# Token separators of the word count: space, tab, line feed, carriage return
# and form feed (no vertical tab, no non-breaking space).
TOKEN_SEPARATORS = " \\t\\n\\r\\f"


def normalize(text: Column) -> Column:
    """Delete all but ASCII letters, digits and whitespace, collapse whitespace
    runs into one space, trim and lower-case.  ``River-bank`` → ``riverbank``."""
    kept = F.regexp_replace(text, f"[^a-zA-Z0-9{ASCII_SPACE_CLASS}]", "")
    collapsed = F.regexp_replace(kept, f"[{ASCII_SPACE_CLASS}]+", " ")
    return F.lower(F.trim(collapsed))


def space_pieces(text: Column) -> Column:
    """Pieces of ``text`` split on the space character, empty pieces dropped."""
    return F.array_remove(F.split(text, " "), "")


def raw_tokens(text: Column) -> Column:
    """Tokens of ``text`` split on space, tab, LF, CR and FF; case, punctuation
    and every other character stay inside tokens."""
    return F.array_remove(F.split(text, f"[{TOKEN_SEPARATORS}]+"), "")


def blank_line(line: Column) -> Column:
    """True for a line that is empty or only ASCII whitespace."""
    return F.regexp_like(line, F.lit(f"^[{ASCII_SPACE_CLASS}]*\\z"))
