"""Time text from the exports, and the text form silver stores.

The exports print times the way the source database does, for example
``02-JUL-24 03.40.45.123456000 PM``.  Parsing is written as plain column
expressions (regular expressions plus ``try_make_timestamp_ntz``), so it runs
inside whole-stage codegen, never throws on junk, and does not depend on the
session time zone: the result is always a naive ``TIMESTAMP_NTZ``.

Accepted layouts, day always first (a time ``h.mm.ss`` after a blank reads as
``h:mm:ss``):

* ``d-MON-yy`` / ``d-MON-yyyy`` alone, with ``h:mm:ss[.f] AM|PM`` or with
  ``H:mm:ss[.f]`` (month abbreviation in any case);
* ``d/M/yyyy``, ``d/M/yy``, ``d-M-yyyy``, ``d.M.yyyy`` alone or with
  ``H:mm:ss[.f]``;
* ``yyyy-MM-dd`` alone or with ``HH:mm:ss[.f]``.

Two-digit years are 2000-2099, a date alone is midnight, fractions keep
microseconds and drop further digits.  Anything else, impossible dates
included, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as the exports print them.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# Silver keeps times as text in this layout (fractions cut).
SILVER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME = r"(?:\s(\d{1,2}):(\d{2}):(\d{2})(?:\.(\d+))?"
_MONTH_NAME = (r"^(\d{1,2})-([A-Za-z]{3})-(\d{4}|\d{2})"
               + _TIME + r"(?:\s([AaPp][Mm]))?)?$")
_NUMERIC = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})" + _TIME + r")?$"
_NUMERIC_LONG_YEAR = r"^(\d{1,2})([-.])(\d{1,2})\2(\d{4})" + _TIME + r")?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:\s(\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?)?$"


def _normalised(text: Column) -> Column:
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(\s)(\d{1,2})\.(\d{2})\.(\d{2})", "$1$2:$3:$4")


# Each accepted layout, with how its groups map onto the canonical
# "year|month|day|hour|minute|second|fraction|am-pm" text.
_LAYOUTS = [
    (_MONTH_NAME, "$3|$2|$1|$4|$5|$6|$7|$8"),
    (_NUMERIC, "$3|$2|$1|$4|$5|$6|$7|"),
    (_NUMERIC_LONG_YEAR, "$4|$3|$1|$5|$6|$7|$8|"),
    (_ISO, "$1|$2|$3|$4|$5|$6|$7|"),
]


def _canonical(t: Column) -> Column:
    out = None
    for pattern, order in _LAYOUTS:
        branch = F.regexp_replace(t, pattern, order)
        out = F.when(t.rlike(pattern), branch) if out is None else \
            out.when(t.rlike(pattern), branch)
    return out


_MONTH_LETTERS = "".join(MONTH_ABBREVIATIONS)


def _from_parts(parts: Column) -> Column:
    """Build the timestamp from the canonical fields (all digits, or empty when absent)."""
    def part(i: int) -> Column:
        return F.get(parts, i)

    def number(i: int) -> Column:
        # "0" + digits: an absent field reads as 0 without a failing cast.
        return F.concat(F.lit("0"), part(i)).cast("int")

    year = number(0) + F.when(F.length(part(0)) == 2, 2000).otherwise(0)
    at = F.instr(F.lit(_MONTH_LETTERS), F.upper(part(1)))
    month = (F.when(part(1).rlike("^[0-9]+$"), number(1))
             .when((at > 0) & (F.pmod(at, F.lit(3)) == 1), F.floor((at + 2) / 3)))
    hour_raw = number(3)
    ampm = F.upper(part(7))
    hour = (F.when(ampm == "", hour_raw)
            .when(hour_raw.between(1, 12),
                  F.pmod(hour_raw, F.lit(12)) + F.when(ampm == "PM", 12).otherwise(0)))
    minute, second = number(4), number(5)
    micros = F.rpad(F.substring(part(6), 1, 6), 6, "0").cast("int")
    seconds = (second.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / 1000000) \
        .cast("decimal(16,6)")
    ok = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, number(2), hour, minute, seconds))


def _once(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    Filters get no common-subexpression elimination, so a value used many
    times would otherwise be recomputed, regular expressions included, once
    per use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_export_time(text: Column) -> Column:
    """Parse export time text into TIMESTAMP_NTZ; unreadable text gives NULL."""
    return _once(_normalised(text), lambda t: _once(F.split(_canonical(t), r"\|"), _from_parts))


def to_silver_text(ts: Column) -> Column:
    """Render a timestamp the way silver stores it: ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, SILVER_TIME_FORMAT)


def silver_log_date(text: Column) -> Column:
    """The calendar day of a silver time text; NULL when it does not read."""
    return F.when((text.isNotNull()) & (text != ""),
                  F.try_to_date(text, SILVER_TIME_FORMAT))


def silver_timestamp(text: Column) -> Column:
    """A silver time text read back as a naive timestamp; NULL when it does not read."""
    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    return F.when(silver_log_date(text).isNotNull(), F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
        field(18, 2).cast("decimal(16,6)")))


def format_timestamps(df, fmt: str = SILVER_TIME_FORMAT):
    """Every timestamp column of ``df`` rendered as text (fractions of a second dropped)."""
    kinds = {"timestamp", "timestamp_ntz"}
    return df.select(*[F.date_format(F.col(f.name), fmt).alias(f.name)
                       if f.dataType.typeName() in kinds else F.col(f.name)
                       for f in df.schema.fields])
