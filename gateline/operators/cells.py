"""Build the completeness matrices in long format.

An *item* is a station, a required component or a check. A *mark* records how many times a unit
completed an item, and has the same schema for all three kinds. A *cell* is the sum of the marks for
an item and a unit. Its ``done_count`` is 0 if the unit has rows for the item but none is completed,
which is a *gap*. If the unit has no rows for the item, there is no cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.text import is_blank
from gateline.operators.cohort import UNIT_KEY, build_cohort, with_serial_count
from gateline.operators.gate import get_audited_rows, is_valid_signoff
from gateline.operators.gathering import run_partitioned_by_serial
from gateline.rules import Rules
from gateline.sources.schemas import (
    CHECK,
    COMPONENT,
    COMPONENT_SERIAL,
    ORDER,
    SERIAL,
    STATION,
)
from gateline.sources.tables import UnitFeeds

STATION_KIND = "station"
COMPONENT_KIND = "component"
CHECKLIST_KIND = "checklist"

# Key columns that identify a matrix and an item. ITEM_KEY is also the sort order within a sheet.
MATRIX_KEY = ("report_date", "family", "item_kind")
ITEM_KEY = ("pinned", "item_order", "item_label")


def is_gap() -> Column:
    return F.col("done_count") == 0


def is_passed() -> Column:
    """Return whether a checklist row has status 1. Any other status, including null, fails."""
    return F.col("check_status").eqNullSafe(1)


def filter_required_checks(checklist: DataFrame, rules: Rules) -> DataFrame:
    """Keep checks monitored for the unit's family. ``item_rank`` overrides ``item_order`` if set."""
    return (
        checklist.filter(F.col(SERIAL).isNotNull())
        .join(rules.checks, CHECK)
        .filter(rules.is_tractor() | F.col("for_cab"))
        .withColumn("item_order", F.coalesce("item_rank", "item_order"))
        .drop("for_cab", "item_rank")
    )


def build_station_marks(
    audited_rows: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one mark per audited row: 1 for a valid sign-off, else 0."""
    key_cols = [*scope_cols, *UNIT_KEY]
    return _build_marks(
        audited_rows, key_cols, STATION_KIND, F.col(ORDER), STATION, is_valid_signoff()
    )


def build_component_marks(components: DataFrame, rules: Rules) -> DataFrame:
    """Return one undated mark per component row: 1 if its serial was recorded, else 0."""
    return _build_marks(
        components.join(rules.pins, COMPONENT, "left"),
        [SERIAL],
        COMPONENT_KIND,
        order=F.coalesce("pinned_order", "display_order"),
        label=COMPONENT,
        done=F.coalesce(
            ~is_blank(COMPONENT_SERIAL), F.lit(rules.null_serial_is_recorded)
        ),
        pinned=F.col("pinned_order").isNotNull(),
    )


def build_checklist_marks(checklist: DataFrame, rules: Rules) -> DataFrame:
    """Return one undated mark per row of a required check: 1 if it passed, else 0."""
    required_checks = filter_required_checks(checklist, rules)
    return _build_marks(
        required_checks,
        [SERIAL],
        CHECKLIST_KIND,
        F.col("item_order"),
        CHECK,
        is_passed(),
    )


def build_undated_marks(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Union the marks from the component and checklist feeds, which have no date."""
    component_marks = build_component_marks(feeds.components, rules)
    return component_marks.unionByName(build_checklist_marks(feeds.checklist, rules))


def aggregate_marks(marks: DataFrame, *unit_cols: str) -> DataFrame:
    """Sum marks into cells, grouping by ``unit_cols`` and item."""
    return marks.groupBy(*unit_cols, "item_kind", *ITEM_KEY).agg(
        F.sum("done_count").alias("done_count")
    )


def build_cells_by_report_date(
    marks: DataFrame, units: DataFrame, *extra_cols: str
) -> DataFrame:
    """Aggregate undated marks by full serial and join them to its report dates in ``units``.

    Pre-aggregating reduces a heavily reused serial to one row per item, so its feed rows are
    neither shuffled to a single task nor fanned out across its many report dates. The aggregation
    and join share one shuffle, whose task size does not grow with the feed. ``extra_cols`` are
    additional columns to select from ``units``.
    """
    cells = run_partitioned_by_serial(
        lambda partition_df: aggregate_marks(partition_df, SERIAL), marks
    )
    return cells.join(units.select(*UNIT_KEY, *extra_cols), SERIAL)


def build_dated_marks(feeds: UnitFeeds, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return station marks and all other marks. They share no cell, so can be summed separately."""
    station_marks = build_station_marks(get_audited_rows(feeds.status, rules))
    return station_marks, build_cells_by_report_date(
        build_undated_marks(feeds, rules), build_cohort(feeds.status, rules)
    )


def with_unit_labels(marks: DataFrame, rules: Rules) -> DataFrame:
    """Replace the serial with the ``family`` and ``unit_label`` that identify it in the report."""
    return marks.select("*", rules.family(), rules.unit_label()).drop(SERIAL)


def build_label_cells(
    marks: DataFrame, rules: Rules, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate marks into report cells, combining serials that share a unit label."""
    return aggregate_marks(
        with_unit_labels(marks, rules),
        *scope_cols,
        "report_date",
        "family",
        "unit_label",
    )


def build_undated_label_cells(
    marks: DataFrame, units: DataFrame, rules: Rules
) -> DataFrame:
    """Like ``build_label_cells``, but for undated marks, using the report dates in ``units``.

    Nearly every unit has a unique label, so its cells need no further aggregation. Only units that
    share a label are shuffled again. Both branches reuse the same shuffle of the feed.
    """
    dated_cells = build_cells_by_report_date(
        marks, with_serial_count(units, rules), "serial_count"
    )
    has_unique_label = F.col("serial_count") == 1
    unique_label_cells = with_unit_labels(
        dated_cells.filter(has_unique_label).drop("serial_count"), rules
    )
    return build_label_cells(dated_cells.filter(~has_unique_label), rules).unionByName(
        unique_label_cells
    )


def find_serial_gaps(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Find gaps per full serial, so that another unit with the same label cannot mask them."""
    station_marks, other_cells = build_dated_marks(feeds, rules)
    return (
        aggregate_marks(station_marks, *UNIT_KEY)
        .unionByName(other_cells)
        .filter(is_gap())
    )


def open_items(gaps: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect each unit's gaps from ``find_serial_gaps`` into sorted (kind, label) ``items``.

    The array size is bounded by the item catalogue, however many rows the unit has. ``extra_cols``
    are additional item columns to include in each struct.
    """
    items = F.sort_array(
        F.collect_set(F.struct("item_kind", "item_label", *extra_cols))
    )
    return gaps.groupBy(*UNIT_KEY).agg(items.alias("items"))


def _build_marks(
    df: DataFrame,
    key_cols: Sequence[str],
    kind: str,
    order: Column,
    label: str,
    done: Column,
    pinned: Column | bool = False,
) -> DataFrame:
    """Project rows to marks. Rows with a null order or label cannot be displayed and are dropped."""
    return df.filter(order.isNotNull() & F.col(label).isNotNull()).select(
        *key_cols,
        F.lit(kind).alias("item_kind"),
        F.lit(pinned).alias("pinned"),
        order.alias("item_order"),
        F.col(label).alias("item_label"),
        done.cast("long").alias("done_count"),
    )
