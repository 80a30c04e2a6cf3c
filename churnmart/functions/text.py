"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# spaces U+2000 to U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NOTHING_TO_STRIP = r"^[!-~]([^\n]*[!-~])?\z"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim looks every character up, so texts that begin and end
    with a visible ASCII character, as most do, are passed on as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_NOTHING_TO_STRIP), c).otherwise(F.btrim(c, F.lit(UNICODE_WHITE_SPACE)))


def is_blank(col: Column | str) -> Column:
    """True when the text is empty after stripping; NULL for NULL."""
    return F.length(strip_ws(col)) == 0
