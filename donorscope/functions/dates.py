"""Date and date-time parsing with a fixed list of patterns.

Accepted forms, tried in order and matched against the whole trimmed text:
``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd``, ``MM/dd/yyyy HH:mm`` and
``MM/dd/yyyy``, each with two-digit month and day. Text that matches no pattern, or names
no real calendar date or clock time, gives NULL. Day-first text is therefore read
month-first when its day is at most 12, and is NULL otherwise.

Month-first text is rearranged into ISO order and a regular expression checks the shape;
``try_cast(... AS timestamp_ntz)`` then validates the calendar (February 30, hour 24 and
second 60 give NULL). All of it is built-in and needs no session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorscope.functions.text import strip_unicode

_ISO = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?)?$"
_MONTH_FIRST = r"^(\d{2})/(\d{2})/(\d{4})( \d{2}:\d{2})?$"


def parse_timestamp(col: Column) -> Column:
    """Parse form date-time text into ``timestamp_ntz``; unreadable text gives NULL."""
    text = F.regexp_replace(strip_unicode(col), _MONTH_FIRST, "$3-$1-$2$4")
    return F.when(text.rlike(_ISO), text.try_cast("timestamp_ntz"))


def parse_date(col: Column) -> Column:
    """Parse a date (or date-time) text into a ``date``; unreadable text gives NULL."""
    return F.to_date(parse_timestamp(col))


def hour_start(col: Column) -> Column:
    """The whole hour a ``timestamp_ntz`` value falls in, as ``timestamp_ntz``.

    Built from the value's own fields, so it does not depend on the session time zone
    (``date_trunc`` returns a zoned timestamp and moves times inside a DST gap).
    """
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))
