"""Column expressions for cleansing the feed.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day format of the feed's date texts; only the first ten characters are read.
DATE_FORMAT = "MM/dd/yyyy"
DATE_PATTERN = "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
# ASCII whitespace as Java's \s defines it: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Street-type spellings shortened by the address rule, long form to short form.
ADDRESS_ABBREVIATIONS: dict[str, str] = {"PLACE": "PL"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_slice(c: ColumnOrName, pos: int, length: int) -> Column:
    """A fixed slice of the text of ``c``; positions count from 1 and position 0 acts as 1."""
    return F.substring(_col(c).cast("string"), max(pos, 1), length)


def concat_parts(*parts: ColumnOrName) -> Column:
    """Concatenation that is null when any part is null (unlike ``concat_ws``)."""
    return F.concat(*[_col(p) for p in parts])


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Every run of ASCII whitespace becomes one space; the ends are not trimmed."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def abbreviate(c: ColumnOrName, mapping: Mapping[str, str] = ADDRESS_ABBREVIATIONS, whole_words: bool = False) -> Column:
    """Replace each long form by its short form, case-sensitive.

    By default occurrences inside words are replaced too (MARKETPLACE -> MARKETPL);
    ``whole_words=True`` only replaces words standing alone.
    """
    out = _col(c)
    for long_form, short_form in mapping.items():
        if whole_words:
            out = F.regexp_replace(out, "\\b" + long_form + "\\b", short_form)
        else:
            out = F.replace(out, F.lit(long_form), F.lit(short_form))
    return out


def normalize_address(c: ColumnOrName) -> Column:
    """Collapse whitespace runs, then shorten PLACE to PL; null stays null."""
    return abbreviate(collapse_whitespace(c))


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points after removing trailing spaces, as CHAR/VARCHAR count it."""
    return F.length(F.rtrim(_col(c)))


def parse_day(c: ColumnOrName) -> Column:
    """The calendar day in the first ten characters of ``c``, strictly ``MM/dd/yyyy``.

    Unpadded fields, other layouts and impossible dates give null.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, DATE_FORMAT))


def full_timestamp(c: ColumnOrName) -> Column:
    """Day and 12-hour time of ``MM/dd/yyyy hh:mm:ss a`` text, as they stand; anything else gives null."""
    text = _col(c)
    afternoon = F.when(F.upper(F.substring(text, 21, 2)) == "PM", 12).otherwise(0)
    hour = F.substring(text, 12, 2).try_cast("int") % 12 + afternoon
    minute, second = F.substring(text, 15, 2).try_cast("int"), F.substring(text, 18, 2).try_cast("int")
    time = F.make_dt_interval(F.lit(0), hour, minute, second)
    return F.when(text.rlike(r"^.{10} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (?i:[AP]M)$"), parse_day(c).cast("timestamp_ntz") + time)


def military_hour_minute(c: ColumnOrName) -> tuple[Column, Column]:
    """Hour and minute of an ``HHmm`` integer; null, out-of-range and negative values give 00:00."""
    t = _col(c).cast("long")
    hour = F.floor(t / F.lit(100))
    minute = t - hour * 100
    valid = t.isNotNull() & hour.between(0, 23) & minute.between(0, 59)
    return (
        F.when(valid, hour).otherwise(F.lit(0)).cast("int"),
        F.when(valid, minute).otherwise(F.lit(0)).cast("int"),
    )


def military_time_valid(c: ColumnOrName) -> Column:
    """True when ``c`` is a real ``HHmm`` time of day."""
    t = _col(c).cast("long")
    hour = F.floor(t / F.lit(100))
    minute = t - hour * 100
    return F.coalesce(t.isNotNull() & hour.between(0, 23) & minute.between(0, 59), F.lit(False))


def occurrence_timestamp(day: ColumnOrName, time_col: ColumnOrName) -> Column:
    """Wall-clock timestamp without zone from a parsed day and an ``HHmm`` time.

    Built field by field, so no session time zone or daylight-saving gap can shift it.
    """
    d = _col(day)
    hour, minute = military_hour_minute(time_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hour, minute, F.lit(0))


def pack_array(*cols: ColumnOrName) -> Column:
    """Pack columns into one array, nulls included."""
    return F.array(*[_col(c) for c in cols])


def as_text(c: ColumnOrName) -> Column:
    """A value rendered as text; integers in decimal."""
    return _col(c).cast("string")
