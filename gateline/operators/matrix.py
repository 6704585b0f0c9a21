"""Marginal totals and dense grids for item-by-unit matrices, computed for many matrices at once.

Cells and the unaggregated item rows they are summed from both have the item key columns,
``unit_label`` and ``done_count``; ``matrix_key`` lists the columns that identify a matrix. A matrix
contains only the items and units that occur in its own cells. Its items come from a catalogue and
fit in one task, whereas its units grow with production and are never collected into one partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gateline.functions.columns import sum_if, rounded_percent
from gateline.operators.cells import ITEM_KEY, MATRIX_KEY, is_gap
from gateline.operators.lookup import join_low_cardinality
from gateline.workspace import materialize


def compute_item_totals(
    item_rows: DataFrame, matrix_key: Sequence[str] = MATRIX_KEY
) -> DataFrame:
    """Compute ``cell_count``, ``gap_count``, ``single_count`` and matrix ``unit_count`` per item.

    The shuffle that aggregates item rows into cells also produces one subtotal row per unit, with
    a null item key. Counting the units afterwards would shuffle all cells a second time.
    """
    unit_key = [*matrix_key, "unit_label"]
    cells = item_rows.groupingSets(
        [[*unit_key, *ITEM_KEY], unit_key], *unit_key, *ITEM_KEY
    ).agg(F.sum("done_count").alias("done_count"))
    is_unit_subtotal = F.col("item_label").isNull()
    return _aggregate_by_item(
        cells, matrix_key, stands_for_unit=is_unit_subtotal
    ).filter(~is_unit_subtotal)


def complete_count(fill_value: int) -> Column:
    """From an item's totals, count the units whose cell is exactly 1 after filling absent cells.

    Absent cells are counted by subtraction, so the dense grid is never built.
    """
    absent_count = F.col("unit_count") - F.col("cell_count")
    return F.col("single_count") + (absent_count if fill_value == 1 else 0)


def completion_pct(fill_value: int) -> Column:
    """From an item's totals, compute the percentage of complete units, rounded to an integer."""
    return rounded_percent(complete_count(fill_value), F.col("unit_count"))


def compute_matrix_totals(
    cells: DataFrame, matrix_key: Sequence[str] = MATRIX_KEY
) -> DataFrame:
    """Count each matrix's rows (items), units, existing cells and gaps, and sum its cells."""
    by_item = [*matrix_key, *ITEM_KEY]
    by_unit = [*matrix_key, "unit_label"]
    subtotals = cells.groupingSets([by_item, by_unit], *by_item, "unit_label").agg(
        F.count("*").alias("cell_count"),
        F.count_if(is_gap()).alias("gap_count"),
        F.sum("done_count").alias("done_total"),
    )
    is_item_subtotal = F.col("unit_label").isNull()
    return subtotals.groupBy(*matrix_key).agg(
        F.count_if(is_item_subtotal).alias("row_count"),
        F.count("unit_label").alias("unit_count"),
        *(
            sum_if(is_item_subtotal, name).alias(name)
            for name in ("cell_count", "gap_count", "done_total")
        ),
    )


def collect_cells_by_unit(
    cells: DataFrame, matrix_key: Sequence[str] = MATRIX_KEY
) -> DataFrame:
    """Return one row per matrix and unit, with a ``cells`` map from item to ``done_count``."""
    entries = F.collect_set(F.struct(F.struct(*ITEM_KEY), "done_count"))
    return cells.groupBy(*matrix_key, "unit_label").agg(
        F.map_from_entries(entries).alias("cells")
    )


def compute_item_totals_from_columns(
    cells_by_unit: DataFrame, matrix_key: Sequence[str] = MATRIX_KEY
) -> DataFrame:
    """Like ``compute_item_totals``, but for the output of ``collect_cells_by_unit``."""
    cells = cells_by_unit.select(
        *matrix_key, F.posexplode("cells").alias("place", "item", "done_count")
    )
    return _aggregate_by_item(
        cells.select("*", "item.*"), matrix_key, stands_for_unit=F.col("place") == 0
    )


def expand_to_dense_grid(
    cells_by_unit: DataFrame, items: DataFrame, matrix_key: Sequence[str] = MATRIX_KEY
) -> DataFrame:
    """Expand the output of ``collect_cells_by_unit`` to one row per unit and item of its matrix.

    ``done_count`` is null for absent cells. Items are joined to the per-unit rows, so the dense
    grid itself is never shuffled.
    """
    grid = join_low_cardinality(cells_by_unit, materialize(items), matrix_key)
    return grid.withColumn(
        "done_count", F.try_element_at("cells", F.struct(*ITEM_KEY))
    ).drop("cells")


def _aggregate_by_item(
    cells: DataFrame, matrix_key: Sequence[str], stands_for_unit: Column
) -> DataFrame:
    """Compute totals per item. ``stands_for_unit`` must be true for exactly one row per unit."""
    totals = cells.groupBy(*matrix_key, *ITEM_KEY).agg(
        F.count("*").alias("cell_count"),
        F.count_if(is_gap()).alias("gap_count"),
        F.count_if(F.col("done_count") == 1).alias("single_count"),
        F.count_if(stands_for_unit).alias("unit_count"),
    )
    return totals.withColumn(
        "unit_count", F.sum("unit_count").over(Window.partitionBy(*matrix_key))
    )
