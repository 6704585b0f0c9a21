"""Long-format report tables, computed for all report dates in the feeds at once."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateline.operators import cells, gate, matrix
from gateline.operators.cohort import UNIT_KEY, build_cohort, report_rows
from gateline.operators.lookup import LookupTable
from gateline.operators.ordering import integer_bucket, with_running_total
from gateline.rules import TRACTOR, Rules
from gateline.sources.schemas import CHECK, CLOCK_NUMBER, ORDER, SERIAL, STATION
from gateline.sources.tables import UnitFeeds
from gateline.workspace import materialize

_ROW_KEY = ("report_date", "family", "item_order", "item_label")
AUDIT_DETAIL_COLUMNS = (
    SERIAL,
    "unit_sequence",
    "unit_set_date",
    "unit_end_of_line_date",
    "unit_complete_date",
    "zone_description",
    STATION,
    CLOCK_NUMBER,
    "employee_name",
    "validation_time",
    "gate_time",
)
_EXCLUDED_COLUMNS = (
    "plant_code",
    "assembly_line_number",
    "assembly_line_description",
    "zone_number",
    "work_station_number",
)


def daily_cohort(status: DataFrame, rules: Rules) -> DataFrame:
    """Return the units per report date. ``gate_state`` is ``timed``, ``untimed`` or ``absent``."""
    units = (
        report_rows(status, rules)
        .groupBy(*UNIT_KEY)
        .agg(
            F.min("unit_sequence").alias("unit_sequence"),
            F.count("*").alias("row_count"),
            gate.latest_gate_time(rules),
            F.bool_or(gate.is_gate(rules)).alias("has_gate_row"),
        )
    )
    gate_state = (
        F.when(F.col("gate_time").isNotNull(), "timed")
        .when(F.col("has_gate_row"), "untimed")
        .otherwise("absent")
    )
    return units.select(
        *UNIT_KEY,
        rules.family(),
        rules.unit_label(),
        "unit_sequence",
        "row_count",
        "gate_time",
        gate_state.alias("gate_state"),
    )


def voided_status_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Return all report rows, with the signer and validation time set to null on late ones."""
    return gate.nullify_late_signoffs(gate.get_audited_rows(status, rules)).select(
        *UNIT_KEY,
        "unit_sequence",
        ORDER,
        STATION,
        CLOCK_NUMBER,
        "employee_name",
        "validation_time",
        "gate_time",
        "is_late",
    )


def late_signoffs(status: DataFrame, rules: Rules) -> DataFrame:
    """Return late sign-offs with their original values, ranked by build order within each day."""
    return in_build_order(gate.late_rows(status, rules))


def in_build_order(late: DataFrame) -> DataFrame:
    """Add a per-day ``sequence_rank`` to late rows and select the audit columns.

    Rows with the same ``unit_sequence`` share a rank, and nulls rank last. Ranks come from running
    totals of the row count per sequence, which avoids sorting a whole day or unit in one task.
    """
    # Replace null sequences with the maximum bigint plus one so that they sort last.
    sort_key = F.coalesce(
        F.col("unit_sequence").cast("decimal(19)"), F.lit(Decimal(2**63))
    )
    late = materialize(
        late.select("report_date", sort_key.alias("place"), *AUDIT_DETAIL_COLUMNS)
    )
    ranks = with_running_total(
        late.groupBy("report_date", "place", "unit_sequence").count(),
        group=["report_date"],
        order=F.col("place"),
        block=integer_bucket("unit_sequence"),
        weight=F.col("count"),
    )
    rank_lookup = LookupTable.for_feed(
        late, ranks.select("report_date", "place", "weight_before"), "place"
    )
    return rank_lookup.join(late, ["report_date", "place"]).select(
        "report_date",
        (F.col("weight_before") + 1).alias("sequence_rank"),
        *AUDIT_DETAIL_COLUMNS,
    )


def station_cells(status: DataFrame, rules: Rules) -> DataFrame:
    """Build the cells of both station matrices for every day."""
    return cells.build_label_cells(
        cells.build_station_marks(gate.get_audited_rows(status, rules)), rules
    )


def build_report_cells(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Build the cells of all six matrices for every day."""
    units = build_cohort(feeds.status, rules)
    undated_cells = cells.build_undated_label_cells(
        cells.build_undated_marks(feeds, rules), units, rules
    )
    return station_cells(feeds.status, rules).unionByName(undated_cells)


def materialize_report_rows(status: DataFrame, rules: Rules) -> DataFrame:
    """Materialize the report rows of a small date range so all sheets share one scan of the feed."""
    return materialize(report_rows(status, rules).drop(*_EXCLUDED_COLUMNS))


def build_single_day_cells(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Build the same cells as ``build_report_cells``, optimized for a single-day status feed.

    The other feeds still cover all days. Joining them to the cohort before aggregating filters out
    most of their rows, and cannot fan out because each serial has only one report date.
    """
    undated_marks = cells.build_undated_marks(feeds, rules)
    cohort_marks = LookupTable.for_feed(
        undated_marks, build_cohort(feeds.status, rules)
    ).join(undated_marks, [SERIAL])
    station_marks = cells.build_station_marks(
        gate.get_audited_rows(feeds.status, rules)
    )
    return cells.build_label_cells(station_marks.unionByName(cohort_marks), rules)


def station_signoff_matrix(status: DataFrame, rules: Rules) -> DataFrame:
    """Count valid sign-offs per station and unit label."""
    return station_cells(status, rules).select(*_ROW_KEY, "unit_label", "done_count")


def station_compliance(status: DataFrame, rules: Rules) -> DataFrame:
    """Count the units with exactly one valid sign-off or no record, per day and station.

    ``completion_pct`` is populated only for tractors.
    """
    marks = cells.with_unit_labels(
        cells.build_station_marks(gate.get_audited_rows(status, rules)), rules
    )
    completion_pct = F.when(
        F.col("family") == TRACTOR, matrix.completion_pct(rules.absent_value)
    )
    return matrix.compute_item_totals(marks, ["report_date", "family"]).select(
        *_ROW_KEY,
        "unit_count",
        matrix.complete_count(rules.absent_value).alias("complete_count"),
        completion_pct.alias("completion_pct"),
    )


def component_matrix(
    status: DataFrame, components: DataFrame, rules: Rules
) -> DataFrame:
    """Count recorded component serials per required component and unit label."""
    marks = cells.build_component_marks(components, rules)
    component_cells = cells.build_undated_label_cells(
        marks, build_cohort(status, rules), rules
    )
    return component_cells.select(*_ROW_KEY, "pinned", "unit_label", "done_count")


def checklist_matrix(
    status: DataFrame, checklist: DataFrame, rules: Rules
) -> DataFrame:
    """Count passed checklist items per monitored check and unit label."""
    marks = cells.build_checklist_marks(checklist, rules)
    checklist_cells = cells.build_undated_label_cells(
        marks, build_cohort(status, rules), rules
    )
    return checklist_cells.select(*_ROW_KEY, "unit_label", "done_count")


def cab_checklist_detail(
    status: DataFrame, checklist: DataFrame, rules: Rules
) -> DataFrame:
    """Return the source rows of the cab checklist matrix, once per report date of each cab."""
    is_cab = ~rules.is_tractor()
    required_checks = cells.filter_required_checks(checklist.filter(is_cab), rules)
    cab_lookup = LookupTable.for_feed(
        checklist, build_cohort(status.filter(is_cab), rules)
    )
    return cab_lookup.join(required_checks, [SERIAL]).select(
        "report_date",
        rules.unit_label(),
        "checklist_id",
        "checklist_item_id",
        "item_order",
        "workstation_id",
        "workstation_name",
        CHECK,
        "check_status",
        F.when(cells.is_passed(), "Yes").alias("test_status"),
    )


def compliance_gaps(feeds: UnitFeeds, rules: Rules) -> DataFrame:
    """Return the zero-valued cells of all matrices: work that has a record but is incomplete."""
    gaps = build_report_cells(feeds, rules).filter(cells.is_gap())
    return gaps.select(*cells.MATRIX_KEY, "item_order", "item_label", "unit_label")
