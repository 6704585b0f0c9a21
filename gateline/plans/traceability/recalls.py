"""Identify the finished units affected by a recall of component lots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateline.functions.text import stripped
from gateline.operators.cohort import report_rows
from gateline.operators.graphs import shortest_paths
from gateline.operators.joins import join_skewed, union_all
from gateline.operators.ordering import with_range_buckets, with_running_total
from gateline.plans.traceability.assemblies import assembly_links
from gateline.plans.traceability.serials import recorded_serials
from gateline.rules import Rules
from gateline.sinks.quarantine import QuarantineSplit, write_with_quarantine
from gateline.sources.schemas import SERIAL
from gateline.workspace import materialize

# The range join between lots and installed serials uses bins of 2^7 consecutive serials.
_BIN_BITS = 7


def validate_and_write_lots(lots: DataFrame, output: str) -> QuarantineSplit:
    """Trim lot bounds and write the lots to ``<output>/lots``, quarantining invalid ones.

    Invalid lots get a ``reason`` so they are not mistaken for lots with no affected units.
    """
    lots = lots.withColumns(
        {bound: stripped(bound) for bound in ("first_serial", "last_serial")}
    )

    def is_missing(bound: str) -> Column:
        return F.coalesce(bound, F.lit("")) == ""

    reason = (
        F.when(F.col("component_code").isNull(), "no_code")
        .when(is_missing("first_serial") | is_missing("last_serial"), "missing_bound")
        .when(F.col("first_serial") > F.col("last_serial"), "reversed_bounds")
    )
    flagged_lots = lots.withColumn("reason", reason)
    return write_with_quarantine(
        flagged_lots, F.col("reason").isNotNull(), f"{output}/lots"
    )


def compute_recall_scope(
    lots: DataFrame, components: DataFrame, status: DataFrame, rules: Rules
) -> DataFrame:
    """Return the finished units containing a part from each valid lot, directly or in a subassembly.

    ``holder_serial`` is the nearest unit that directly contains such a part, with ties broken by
    lowest serial, and ``link_count`` is the number of hops to it. ``report_date`` is the finished
    unit's latest report date.
    """
    matched_units = materialize(match_lots_to_units(lots, components))
    paths = shortest_paths(assembly_links(status, components))
    paths = paths.select(
        F.col("source").alias(SERIAL), F.col("target").alias("holder"), "hops"
    )
    direct_matches = matched_units.withColumns(
        {SERIAL: F.col("holder"), "hops": F.lit(0)}
    )
    affected_units = (
        union_all([direct_matches, join_skewed(matched_units, paths, ["holder"])])
        .groupBy("lot_id", "recall_code", SERIAL)
        .agg(F.min(F.struct("hops", "holder")).alias("nearest"))
    )
    latest_report_date = F.max("report_date").alias("report_date")
    finished_units = report_rows(status, rules).groupBy(SERIAL).agg(latest_report_date)
    return join_skewed(affected_units, finished_units, [SERIAL]).select(
        "lot_id",
        "recall_code",
        SERIAL,
        rules.family(),
        "report_date",
        F.col("nearest.hops").alias("link_count"),
        F.col("nearest.holder").alias("holder_serial"),
    )


def match_lots_to_units(lots: DataFrame, components: DataFrame) -> DataFrame:
    """Match each lot to every unit (``holder``) that recorded a serial within the lot's bounds.

    Joining on component code alone would compare each lot with every serial of that component.
    Instead, bounds and serials are sorted together once, mapping each lot to a range of serial
    indices. A binned range join then compares a lot only with the bins it overlaps, regardless
    of the range's width.
    """
    installed_serials = recorded_serials(
        components.dropna(subset=[SERIAL, "component_code"])
    ).select(
        "component_code",
        F.col("component_serial").alias("text"),
        F.col(SERIAL).alias("holder"),
    )
    lot_key = ("component_code", "lot_id", "recall_code")
    # On ties, lower bounds sort before serials and upper bounds after, so both are inclusive.
    point_dfs = [
        lots.select(*lot_key, F.col("first_serial").alias("text")),
        installed_serials.distinct(),
        lots.select(*lot_key, F.col("last_serial").alias("text")),
    ]
    points = union_all(
        df.withColumn("side", F.lit(side)) for side, df in enumerate(point_dfs)
    )
    sort_columns = ["text", "side", "lot_id", "holder"]
    is_serial = F.col("side") == 1
    points = with_running_total(
        with_range_buckets(points, ["component_code", *sort_columns]),
        group=["component_code"],
        order=F.struct(*sort_columns),
        block=F.col("block"),
        weight=is_serial,
    )
    points = materialize(points)
    serial_index = F.col("weight_before")
    bins = F.sequence(
        F.shiftright("start", _BIN_BITS), F.shiftright(F.col("stop") - 1, _BIN_BITS)
    )
    lot_ranges = (
        points.filter(~is_serial)
        .groupBy(*lot_key)
        .agg(F.min(serial_index).alias("start"), F.max(serial_index).alias("stop"))
        .filter(F.col("start") < F.col("stop"))
        .withColumn("bin", F.explode(bins))
    )
    binned_serials = points.filter(is_serial).select(
        "component_code",
        F.shiftright(serial_index, _BIN_BITS).alias("bin"),
        serial_index,
        "holder",
    )
    return (
        join_skewed(lot_ranges, binned_serials, ["component_code", "bin"])
        .filter((F.col("start") <= serial_index) & (serial_index < F.col("stop")))
        .select("lot_id", "recall_code", "holder")
        .distinct()
    )
