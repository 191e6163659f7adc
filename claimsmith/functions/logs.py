"""Pipeline log lines, written ``yyyy-MM-dd HH:mm:ss - message``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " - "


def log_message(col: Column | str) -> Column:
    """Text after the first separator, up to the next one; null without one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, SEPARATOR, -1), 1)


def log_message_rest(col: Column | str) -> Column:
    """Everything after the first separator (messages may contain it too)."""
    c = F.col(col) if isinstance(col, str) else col
    pos = F.instr(c, SEPARATOR)
    return F.when(pos > 0, F.substring(c, pos + len(SEPARATOR), 1 << 30))


def log_action(col: Column | str) -> Column:
    """First word of the message: ``Found``, ``Archived``, ``===`` ...

    Lines without the separator (blank lines, stack traces, broken
    separators) give null.
    """
    return F.get(F.split(log_message(col), " ", -1), 0)


def log_time(col: Column | str) -> Column:
    """The leading ``yyyy-MM-dd HH:mm:ss`` stamp as a timestamp without zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
