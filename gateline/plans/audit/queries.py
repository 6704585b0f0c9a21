"""Entry points that run the audits against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from gateline.plans.audit import blind_spots, line_order, sampling, signoffs
from gateline.sources.tables import Tables


def absent_station_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station cells shown as done only because the unit has no record for that station."""
    tables = Tables(spark, data_dir)
    return blind_spots.absent_station_cells(tables.status, tables.rules)


def missing_component_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished units' components with no serial, including those that pass in the report."""
    tables = Tables(spark, data_dir)
    return blind_spots.missing_component_serials(
        tables.status, tables.components, tables.rules
    )


def unit_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct units that map to the same sheet column."""
    tables = Tables(spark, data_dir)
    return blind_spots.find_label_collisions(tables.status, tables.rules)


def units_on_several_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units split across multiple daily reports and show the effect on their late count."""
    tables = Tables(spark, data_dir)
    return blind_spots.units_on_several_days(tables.status, tables.rules)


def units_missed_by_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that left the line after the daily run, with their late and unsigned counts."""
    tables = Tables(spark, data_dir)
    return blind_spots.units_missed_by_schedule(tables.status, tables.rules)


def repeated_signoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with more than one valid sign-off for the same unit."""
    tables = Tables(spark, data_dir)
    return signoffs.repeated_signoffs(tables.status, tables.rules)


def doubtful_signoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted sign-offs whose name, clock number or time is missing or implausible."""
    tables = Tables(spark, data_dir)
    return signoffs.doubtful_signoffs(tables.status, tables.rules)


def late_rate_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's late sign-off rate and delay after the gate."""
    tables = Tables(spark, data_dir)
    return signoffs.late_rate_by_employee(tables.status, tables.rules)


def signoff_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who signed many stations in quick succession."""
    tables = Tables(spark, data_dir)
    return signoffs.signoff_bursts(tables.status, tables.rules)


def self_inspected_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose gate was signed by someone who also worked on them."""
    tables = Tables(spark, data_dir)
    return signoffs.self_inspected_units(tables.status, tables.rules)


def skipped_stations_on_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations skipped by units still on the line, while there is time to correct them."""
    tables = Tables(spark, data_dir)
    return line_order.skipped_stations_on_line(tables.status, tables.rules)


def out_of_order_signoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations signed after any downstream station."""
    tables = Tables(spark, data_dir)
    return line_order.out_of_order_signoffs(tables.status, tables.rules)


def gate_choice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sign-offs that would be voided if another station order were the gate."""
    tables = Tables(spark, data_dir)
    return line_order.gate_choice_comparison(tables.status, tables.rules)


def station_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive signed stations to identify bottlenecks."""
    tables = Tables(spark, data_dir)
    return line_order.station_transit_times(tables.status, tables.rules)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of each day's tractors and cabs for re-inspection."""
    tables = Tables(spark, data_dir)
    return sampling.audit_sample(tables.status, tables.rules)
