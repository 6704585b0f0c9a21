"""Helpers for inspecting Spark query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final executed plan if an action has run on ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_parquet_scans(df: DataFrame) -> list[dict[str, str]]:
    """Return the properties of each Parquet scan, such as ``ReadSchema`` and ``PushedFilters``."""
    nodes = get_physical_plan(df, "formatted").split("\n\n")
    scans = [
        dict(re.findall(r"^(\w+): (.*)$", node, re.MULTILINE))
        for node in nodes
        if re.match(r"\s*\(\d+\) Scan parquet", node)
    ]
    assert scans, "The plan reads no Parquet."
    return scans
