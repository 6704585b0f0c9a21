"""Test data builders. All serial numbers, names and addresses are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gateline import UnitFeeds
from gateline.sources.schemas import TABLES

DAY = date(2024, 3, 5)
EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
STATION_ORDERS = {
    "FRAME": 10,
    "AXLE": 50,
    "PAINT": 60,
    "CABIN": 120,
    "GATE": 182,
    "WASH": 200,
}


def at(time_of_day: str, day: date | str = DAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_of_day}")


def signoff(
    serial: str | None,
    station: str | None,
    employee: str | None = None,
    signed: str | None = None,
    day: date | str = DAY,
    **overrides,
) -> dict:
    """Build a status row with end-of-line date ``day``, signed that day at ``signed`` (HH:mm)."""
    return {
        "plant_code": "P1",
        "unit_serial_number": serial,
        "unit_end_of_line_date": f"{day} 14:00:00",
        "work_station_order": STATION_ORDERS.get(station),
        "work_station_description": station,
        "employee_clock_number": employee,
        "employee_name": employee,
        "validation_date": signed and str(at(signed, day)),
        **overrides,
    }


def component(
    serial: str | None, name: str, order: int | None, component_serial: str | None
) -> dict:
    return {
        "unit_serial_number": serial,
        "component_code": name,
        "component_descp": name,
        "display_order": order,
        "component_serial_number": component_serial,
    }


def check(serial: str | None, name: str, order: int | None, status: int | None) -> dict:
    return {
        "unit_serial_number": serial,
        "check_description": name,
        "item_order": order,
        "check_status": status,
    }


def arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build the named table from tuples in column order or dicts (missing keys become null)."""
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), TABLES[name])


def unit_feeds(
    spark: SparkSession, status=(), components=(), checklist=()
) -> UnitFeeds:
    return UnitFeeds(
        table(spark, "unit_status", status),
        table(spark, "req_comps", components),
        table(spark, "unit_checklist_summary", checklist),
    )


def add_parquet_file(
    folder: Path | str, name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table to ``folder`` as two Parquet files. Unspecified tables are empty."""
    assert tables.keys() <= TABLES.keys()
    for name in TABLES:
        rows = tables.get(name, [])
        add_parquet_file(folder, name, rows[::2])
        add_parquet_file(folder, name, rows[1::2])
    return str(folder)


def feed_text(name: str, rows: Iterable[dict | tuple]) -> str:
    """Serialize rows as pipe-delimited feed lines. Values must not require quoting."""
    return "".join(
        "|".join("" if value is None else str(value) for value in record.values())
        + "\n"
        for record in arrow_table(name, rows).to_pylist()
    )


def list_visible_files(folder: Path | str) -> list[str]:
    """List the names in a directory, excluding the hidden files that Spark readers skip."""
    return sorted(path.name for path in Path(folder).glob("[!_.]*"))
