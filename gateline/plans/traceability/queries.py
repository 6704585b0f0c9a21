"""Entry points that run the traceability jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from gateline.plans.traceability import recalls
from gateline.sources.tables import Tables
from gateline.workspace import new_scratch_path


def component_recall_scope(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find finished units with parts from a recalled lot at any depth; quarantine invalid lots."""
    tables = Tables(spark, data_dir)
    lots = recalls.validate_and_write_lots(
        tables.read("recalled_lots"), output or new_scratch_path(spark, "recall")
    )
    return recalls.compute_recall_scope(
        lots.accepted, tables.components, tables.status, tables.rules
    )
