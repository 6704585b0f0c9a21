"""Site configuration: monitored items and parsing rules for serial numbers and timestamps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateline.functions.times import STANDARD, TimeFormat, parse_timestamp
from gateline.sources.literals import literal_table
from gateline.sources.schemas import SERIAL, TABLES

TRACTOR = "tractor"
CAB = "cab"


@dataclass(frozen=True, eq=False)
class Rules:
    """The configuration shared by all jobs.

    Attributes:
        lists: Loads a rule table by name. Called lazily, only for the tables a job uses.
        gate_order: The quality gate's position on the line. Lower orders are upstream of it.
        tractor_prefix: The serial prefix that identifies tractors. All other units are cabs.
        label_offset: The number of leading serial characters dropped to form the unit label.
        absent_value: The value shown on a sheet when a unit has no record for an item.
        null_serial_is_recorded: Whether a null component serial counts as recorded. A blank serial
            never does.
        time_formats: The accepted timestamp formats. Values in any other format parse to null.
    """

    lists: Callable[[str], DataFrame]
    gate_order: int = 182
    tractor_prefix: str = "Z"
    label_offset: int = 5
    absent_value: int = 1
    null_serial_is_recorded: bool = True
    time_formats: tuple[TimeFormat, ...] = (STANDARD,)

    @classmethod
    def from_lists(
        cls,
        spark: SparkSession,
        stations: Iterable[str],
        checks: Iterable[tuple[str, bool, int | None]] = (),
        pins: Mapping[str, int] | None = None,
        **settings,
    ) -> Rules:
        """Build rules from in-memory lists. Each check is a uniquely named ``(name, for_cab, rank)``."""
        checks = list(checks)
        if len({name for name, _, _ in checks}) < len(checks):
            raise ValueError(
                "A check is listed more than once, which would double its counts."
            )
        rows_by_table = {
            "monitored_stations": [(name,) for name in set(stations)],
            "monitored_checks": checks,
            "pinned_components": list((pins or {}).items()),
        }
        tables = {
            name: literal_table(spark, rows_by_table[name], TABLES[name])
            for name in rows_by_table
        }
        return cls(tables.__getitem__, **settings)

    @cached_property
    def stations(self) -> DataFrame:
        """The monitored stations."""
        return self.lists("monitored_stations")

    @cached_property
    def checks(self) -> DataFrame:
        """The monitored checks, with ``for_cab`` and an optional ``item_rank``."""
        return self.lists("monitored_checks")

    @cached_property
    def pins(self) -> DataFrame:
        """The components that sort after all others, with their ``pinned_order``."""
        return self.lists("pinned_components")

    def is_tractor(self, serial_col: str = SERIAL) -> Column:
        return F.col(serial_col).startswith(self.tractor_prefix)

    def family(self) -> Column:
        """Derive the unit family (``tractor`` or ``cab``) from the serial number."""
        return F.when(self.is_tractor(), TRACTOR).otherwise(CAB).alias("family")

    def unit_label(self) -> Column:
        """Return the unit's column header on a sheet, which is empty for very short serials."""
        return F.substr(SERIAL, F.lit(self.label_offset + 1)).alias("unit_label")

    def time(self, column: str) -> Column:
        """Parse a string column as a timestamp, returning null for unparseable values."""
        return parse_timestamp(column, self.time_formats)
