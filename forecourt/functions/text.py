"""Text rules: blanks, declared lengths, anchored formats and e-mail keys.

Only U+0020 counts as a space here: a lone tab or a no-break space is
content, as in the declared checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(_col(c), F.lit(" "))


def is_blank(c: Column | str) -> Column:
    """True for empty or all-space text, NULL for NULL."""
    return F.length(strip_spaces(c)) == 0


def declared_length(c: Column | str) -> Column:
    """Characters counted against a declared limit: trailing spaces are not counted."""
    return F.length(F.rtrim(_col(c), F.lit(" ")))


def matches(c: Column | str, pattern: str) -> Column:
    """Whole-value, case-sensitive match of a Java regex (anchor it with \\A and \\z)."""
    return _col(c).rlike(pattern)


def email_key(c: Column | str) -> Column:
    """An e-mail compared without surrounding spaces and with ASCII letters lower-cased.

    NULL for NULL or blank addresses, which never match anything.
    """
    s = strip_spaces(c)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(s, upper, upper.lower())
    return F.when(F.length(s) > 0, lowered)


def key_text(*cols: str) -> Column:
    """A row key as decimal text, composite keys joined by a comma; NULL if any part is NULL."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)
