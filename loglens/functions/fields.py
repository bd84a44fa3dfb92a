"""Parsing of individual log fields into typed values.

Every function is a built-in column expression that yields NULL, rather than
raising, for malformed input, whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.schema import WEEKDAY_LABELS

# day (1-2 digits) / three-letter month / four-digit year (there is no year 0)
LOG_DATE_SHAPE = r"^[0-9]{1,2}/[A-Za-z]{3}/(?!0000)[0-9]{4}\z"
LOG_DATE_FORMAT = "d/MMM/yyyy"

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer value of ``text`` after trimming spaces, else NULL.

    Only an optional sign followed by ASCII digits is accepted, within the
    range of ``type_name``; so ``-``, ``1.5``, empty text and tabs give NULL.
    """
    return integer_of_trimmed(F.trim(text), type_name)


def integer_of_trimmed(trimmed: Column, type_name: str = "bigint") -> Column:
    """:func:`strict_integer` for text whose spaces are already trimmed."""
    return F.when(trimmed.rlike(INTEGER_SHAPE), trimmed.try_cast(type_name))


def extract_token(text: Column, separator: str, position: int) -> Column:
    """Piece ``position`` (zero-based) after cutting at every match of the
    regular expression ``separator``; NULL when there are fewer pieces."""
    return F.get(F.split(text, separator), position)


def extract_bracketed(text: Column) -> Column:
    """Text after the first ``[`` up to the next ``[`` or ``]`` or the end.

    NULL when ``text`` is NULL or has no ``[``; may be empty.
    """
    return F.when(text.contains("["), F.regexp_extract(text, r"\[([^\[\]]*)", 1))


def parse_log_date(text: Column, default: Column | None = None, strict: bool = False) -> Column:
    """Parse ``d/Mon/yyyy`` (month in any letter case) into a date.

    Impossible days (``31/Feb/2026``) and text of any other shape give NULL,
    or, with ``strict``, fail the query with the offending text.  NULL or
    blank text gives ``default`` (NULL unless a column is passed, for example
    ``F.current_date()``).
    """
    parsed = F.when(text.rlike(LOG_DATE_SHAPE), F.try_to_date(text, LOG_DATE_FORMAT))
    blank = text.isNull() | (F.trim(text) == "")
    fallback = default if default is not None else F.lit(None).cast("date")
    if strict:
        failed = F.raise_error(F.concat(F.lit("not a log date: "), text)).cast("date")
        parsed = F.when(parsed.isNull(), failed).otherwise(parsed)
    return F.when(blank, fallback).otherwise(parsed)


def log_date_text(stamp: Column) -> Column:
    """The date part of a stamp field: without a leading ``[``, cut before
    the first ``:``."""
    return F.substring_index(F.regexp_replace(stamp, r"^\[", ""), ":", 1)


def request_date(stamp: Column) -> Column:
    """Request date as written in the stamp field; the UTC offset is ignored.

    The part before the first ``:`` is reduced to its bracketed text and
    parsed; NULL when the stamp is NULL, has no ``[`` there, or the date
    does not exist.
    """
    inner = extract_bracketed(extract_token(stamp, ":", 0))
    return F.when(inner.isNotNull(), parse_log_date(inner))


def request_time(stamp: Column) -> Column:
    """Pieces 2-4 of the stamp cut at every ``:``, joined by ``:``.

    NULL when there are fewer than four pieces; no range check.
    """
    return time_of_stamp_pieces(F.split(stamp, ":"))


def time_of_stamp_pieces(pieces: Column) -> Column:
    """:func:`request_time` for a stamp already cut at every ``:``."""
    return F.when(
        F.size(pieces) >= 4,
        F.concat_ws(":", F.get(pieces, 1), F.get(pieces, 2), F.get(pieces, 3)),
    )


def weekday_label(date: Column, labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Label of ``date``'s weekday, Sunday first; NULL for a NULL date."""
    if len(labels) != 7:
        raise ValueError("weekday labels must have seven entries, Sunday first")
    return F.get(F.array(*[F.lit(x) for x in labels]), F.dayofweek(date) - 1)


def request_method(request: Column) -> Column:
    """First piece of the request cut at every single space."""
    return F.get(F.split(request, " "), 0)


def request_target(request: Column) -> Column:
    """Second piece of the request cut at every single space, or NULL."""
    return F.get(F.split(request, " "), 1)


def route_of(target: Column) -> Column:
    """The target up to its first ``?``, with surrounding spaces trimmed."""
    return F.trim(F.substring_index(target, "?", 1))


_TIME_SHAPE = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def written_timestamp(date: Column, time: Column) -> Column:
    """Request date and time as written, as ``timestamp_ntz``; NULL when
    either is missing or the time is not a valid ``HH:mm:ss``."""
    text = F.concat_ws(" ", date.cast("string"), time)
    return F.when(date.isNotNull() & time.rlike(_TIME_SHAPE), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss")))
