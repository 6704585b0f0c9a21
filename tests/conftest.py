import os
import shutil
from pathlib import Path

import pytest

from gateline import build_session
from gateline.catalog import QUERIES
from gateline.sources.rule_file import read_rules
from tests import example
from tests.awkward import awkward_tables
from tests.builders import EXAMPLES_DIR, unit_feeds, write_tables
from tests.comparison import sorted_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST, which must not affect any result.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def rules(spark):
    """Load the example site's rules."""
    return read_rules(spark, str(EXAMPLES_DIR / "rules.toml"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def feeds(spark):
    """Build the input feeds for the worked example."""
    return unit_feeds(spark, example.STATUS, example.COMPONENTS, example.CHECKLIST)


@pytest.fixture
def query(spark, tmp_path):
    """Provide a helper that runs a named query with the example rules and returns sorted rows."""

    def run_query(name: str, unit_status=(), *args, **tables) -> list[tuple]:
        data_dir = write_tables(tmp_path / name, unit_status=unit_status, **tables)
        shutil.copy(EXAMPLES_DIR / "rules.toml", data_dir)
        return sorted_rows(QUERIES[name](spark, data_dir, *args))

    return run_query
