"""Gate audit: upstream work must be signed off before the unit passes the quality gate.

A unit's ``gate_time`` is its latest parseable gate sign-off time for the report date. A row is
*late* if its station order is below the gate's and it was signed strictly after that time. A row
with a null order, validation time or gate time is not late.

Gate times are aggregated and joined back rather than computed over a window, which would sort all
rows of a heavily reused serial in one task. ``scope_cols`` lists additional grouping columns, such
as a snapshot id; each group is audited independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.columns import is_true
from gateline.functions.times import seconds_between
from gateline.operators.cohort import UNIT_KEY, report_rows, timed
from gateline.operators.lookup import LookupTable
from gateline.rules import Rules
from gateline.sources.schemas import CLOCK_NUMBER, ORDER


def is_gate(rules: Rules) -> Column:
    return F.col(ORDER) == rules.gate_order


def is_upstream(rules: Rules) -> Column:
    return F.col(ORDER) < rules.gate_order


def gate_signoff_time(rules: Rules) -> Column:
    """Return the validation time for gate rows and null for all other report rows."""
    return F.when(is_gate(rules), F.col("validation_time"))


def latest_gate_time(rules: Rules) -> Column:
    """Return the aggregate expression that computes ``gate_time`` from a unit's report rows."""
    return F.max(gate_signoff_time(rules)).alias("gate_time")


def is_signed_after(gate_time_col: str = "gate_time") -> Column:
    """Check whether the row was signed strictly after the given time; false if either is null."""
    return is_true(F.col("validation_time") > F.col(gate_time_col))


def delay_seconds() -> Column:
    """Return the seconds between the gate time and the row's sign-off."""
    return seconds_between("gate_time", "validation_time")


def is_valid_signoff() -> Column:
    """Check whether an audited row is signed and not late.

    Any non-null employee name counts, even if it is blank or the row has no validation time.
    """
    return ~F.col("is_late") & F.col("has_signer")


def is_unsigned() -> Column:
    """Check whether an audited row has no signer and is not late."""
    return ~F.col("is_late") & ~F.col("has_signer")


def compute_gate_times(
    status: DataFrame, rules: Rules, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per unit that has a ``gate_time``. Only gate rows are parsed."""
    gate_rows = timed(report_rows(status, rules).filter(is_gate(rules)))
    return gate_rows.groupBy(*scope_cols, *UNIT_KEY).agg(
        F.max("validation_time").alias("gate_time")
    )


def build_gate_lookup(
    status: DataFrame, rules: Rules, scope_cols: Sequence[str] = ()
) -> LookupTable:
    """Build a gate time lookup that can be joined to any subset of the feed's report rows."""
    return LookupTable.for_feed(status, compute_gate_times(status, rules, scope_cols))


def with_late_flag(
    df: DataFrame,
    gate_lookup: LookupTable,
    rules: Rules,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``gate_time`` and ``is_late`` to report rows. ``gate_lookup`` has one row per unit."""
    # Most jobs only need to know whether a name is present, so a flag avoids shuffling the name.
    df = df.withColumn("has_signer", F.col("employee_name").isNotNull())
    joined = gate_lookup.join(df, [*scope_cols, *UNIT_KEY], "left")
    return joined.withColumn("is_late", is_true(is_upstream(rules) & is_signed_after()))


def flag_auditable_rows(
    df: DataFrame, gate_lookup: LookupTable, rules: Rules
) -> DataFrame:
    """Like ``with_late_flag``, but keep only upstream rows with validation and gate times."""
    joined = gate_lookup.join(timed(df.filter(is_upstream(rules))), UNIT_KEY)
    return joined.filter(F.col("gate_time").isNotNull()).withColumn(
        "is_late", is_signed_after()
    )


def get_audited_rows(
    status: DataFrame, rules: Rules, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all report rows with their unit's ``gate_time`` and an ``is_late`` flag."""
    return with_late_flag(
        report_rows(status, rules),
        build_gate_lookup(status, rules, scope_cols),
        rules,
        scope_cols,
    )


def get_auditable_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Return the report rows that could be late, with ``gate_time`` and ``is_late``."""
    return flag_auditable_rows(
        report_rows(status, rules), build_gate_lookup(status, rules), rules
    )


def late_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Return the late report rows with their original values."""
    return get_auditable_rows(status, rules).filter("is_late")


def nullify_late_signoffs(audited: DataFrame) -> DataFrame:
    """Set the signer and validation time of late rows to null without dropping the rows."""
    signoff_cols = (CLOCK_NUMBER, "employee_name", "validation_time")
    return audited.withColumns(
        {name: F.when(~F.col("is_late"), F.col(name)) for name in signoff_cols}
    )
