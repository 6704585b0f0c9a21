"""Functions for timezone-naive timestamps. None depends on the session time zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from gateline.functions.text import extract_full_match


@dataclass(frozen=True)
class TimeFormat:
    """A supported timestamp format.

    Attributes:
        name: The format name reported in audits.
        shape: A regex that the trimmed text must fully match.
        day_text: A ``str.format`` template that renders a date in this format.
        to_iso: An optional regex replacement that puts the groups of ``shape`` in ISO order.
    """

    name: str
    shape: str
    day_text: str = "{0.year:04}-{0.month:02}-{0.day:02}"
    to_iso: str | None = None

    def read(self, text: Column | str) -> Column:
        """Parse the text, returning null if it does not match or is not a valid timestamp."""
        iso_text = extract_full_match(text, self.shape)
        if self.to_iso:
            iso_text = F.regexp_replace(iso_text, self.shape, self.to_iso)
        return iso_text.try_cast("timestamp_ntz")


_YEAR_PATTERN = r"(?!0000)\d{4}"
STANDARD = TimeFormat("standard", rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d")
SLASHED = TimeFormat(
    "slashed",
    rf"(\d\d)/(\d\d)/({_YEAR_PATTERN}) (\d\d:\d\d)",
    day_text="{0.month:02}/{0.day:02}/{0.year:04}",
    to_iso="$3-$1-$2 $4:00",
)
DATE_ONLY = TimeFormat("day_only", rf"{_YEAR_PATTERN}-\d\d-\d\d")
ISO = TimeFormat("iso", rf"{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?")
FORMATS = {
    time_format.name: time_format for time_format in (STANDARD, ISO, SLASHED, DATE_ONLY)
}


def parse_timestamp(
    text: Column | str, formats: Sequence[TimeFormat] = (STANDARD,)
) -> Column:
    """Parse the text with the first matching format, or return null if none matches."""
    return F.coalesce(*(time_format.read(text) for time_format in formats))


def timestamp_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def combine_date_and_time(day: str, time_of_day: time) -> Column:
    """Combine the date column ``day`` with ``time_of_day`` into a timestamp."""
    parts = (0, time_of_day.hour, time_of_day.minute, time_of_day.second)
    return F.col(day).cast("timestamp_ntz") + F.make_dt_interval(*map(F.lit, parts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.try_subtract(end, start).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)


def hour_start(timestamp_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp_col))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def shift(timestamp: Column | str) -> Column:
    """Return the eight-hour work shift index: 0 from 06:00, 1 from 14:00 and 2 from 22:00."""
    return F.floor(F.pmod(F.hour(timestamp) - 6, 24) / 8)
