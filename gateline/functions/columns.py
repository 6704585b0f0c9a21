"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column | str) -> Column:
    """Evaluate ``value`` once per row, however many downstream filters and joins reference it.

    Catalyst inlines a derived column's expression into every filter it pushes down, which
    multiplies the cost of parsing. A generator acts as an optimization barrier. Use this as the
    top-level expression of a ``withColumn``.
    """
    return F.explode(F.array(value))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return an integer percentage, rounded half to even.

    Dividing before multiplying is intentional and affects rounding: 23 of 40 is 57, not 58.
    """
    return F.bround(numerator / denominator * 100).cast("int")


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows matching the condition, or return 0 if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def rollup_level(num_columns: int) -> Column:
    """Return how many of a rollup's ``num_columns`` grouping columns the row is grouped by."""
    return (
        (num_columns - F.bit_count(F.grouping_id())).cast("int").alias("detail_level")
    )
