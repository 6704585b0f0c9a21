"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def fingerprint(*cols: Column | str) -> Column:
    """Hash the columns into a non-null 128-bit key for joining decisions back to their rows."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def group_key(*col_names: str) -> Column:
    """Serialize the named columns into a single null-safe string join key."""
    return F.to_json(
        F.struct(*(F.col(name).alias(str(i)) for i, name in enumerate(col_names)))
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_name = unused_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_decisions(
    df: DataFrame, join_key: Column, decisions_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join the (key, value) ``decisions_df`` on ``join_key``, adding its value as ``output_col``.

    Uses a shuffle hash join built on the narrow decisions table to avoid sorting the text in ``df``.
    """
    key_name = unused_column_name(df, f"{output_col}_key")
    decisions_df = decisions_df.toDF(key_name, output_col).hint("shuffle_hash")
    return df.join(decisions_df, join_key == F.col(key_name), "left").drop(key_name)
