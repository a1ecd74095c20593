"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trim,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
)

from tallyhouse.functions.columns import ColumnOrName, as_column, first_match
from tallyhouse.policy import ONE_DAY, SOURCE_TIME_FORMATS, Phase, TimeFormat

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def parse_time_text(
    text: ColumnOrName, formats: Sequence[TimeFormat] = SOURCE_TIME_FORMATS
) -> Column:
    """Parse a timestamp string in epoch seconds or one of ``formats``, returning null on failure.

    The format is selected by regex. Trying each format in turn would be several times slower,
    because every failed attempt raises an exception inside the JVM.
    """
    trimmed = trim(text)
    cases = [
        (trimmed.rlike(r"\A\d{9,10}\z"), timestamp_seconds(trimmed.try_cast("long")))
    ]
    for fmt in formats:
        text_with_zone = concat(trimmed, lit(f" {fmt.zone}")) if fmt.zone else trimmed
        pattern = f"{fmt.pattern} VV" if fmt.zone else fmt.pattern
        matches_format = trimmed.rlike(rf"(?i)\A(?:{fmt.shape})\z")
        cases.append((matches_format, try_to_timestamp(text_with_zone, lit(pattern))))
    return first_match(cases)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for 00:00 UTC on the given date."""
    return lit(datetime.combine(day, time.min, UTC))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated towards zero."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function("div", micros, lit(MICROS_PER_SECOND))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, unrounded hours from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def date_in_phase(day: ColumnOrName, phase: Phase) -> Column:
    """Check whether a date is within the phase, including both bounds."""
    return as_column(day).between(phase.first, phase.last)


def timestamp_in_phase(timestamp: ColumnOrName, phase: Phase) -> Column:
    """Check whether a timestamp's UTC date is in the phase. Supports predicate pushdown."""
    ts = as_column(timestamp)
    return (ts >= utc_midnight(phase.first)) & (ts < utc_midnight(phase.last + ONE_DAY))


def phase_name(day: ColumnOrName, phases: Sequence[Phase]) -> Column:
    """Return the name of the phase containing a date, or null if there is none."""
    return first_match((date_in_phase(day, phase), phase.name) for phase in phases)
