"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense, with the ASCII separators U+001C..U+001F, which Python's
# str.strip also removes.
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Anything that is not an ASCII letter, ASCII digit or white space.
_NOT_PLAIN = r"(?U)[^a-zA-Z0-9\s\x{1c}-\x{1f}]"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (by default Spark's trim only removes spaces).

    Every answer of every form passes here. A trim takes little generated code, so that a projection
    over all answers stays small enough for the JVM to compile; with a regular expression it does not.
    """
    return F.trim(col, F.lit(WHITE_SPACE))


def clean_location(col: Column) -> Column:
    """Keep ASCII letters, digits and white space, strip the ends; NULL becomes 'Unknown'.

    Accented letters vanish rather than being folded: 'Non précisé' gives 'Non prcis'.
    """
    return F.coalesce(strip_unicode(F.regexp_replace(col, _NOT_PLAIN, "")), F.lit("Unknown"))
