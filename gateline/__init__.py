"""Process-compliance reporting for assembly lines, on Apache Spark."""

from gateline.rules import Rules
from gateline.session import build_session
from gateline.sources.deliveries import Deliveries
from gateline.sources.tables import Tables, UnitFeeds

__all__ = ["Deliveries", "Rules", "Tables", "UnitFeeds", "build_session"]
