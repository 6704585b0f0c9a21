"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gateline.plans.audit import queries as audit
from gateline.plans.checklists import queries as checklists
from gateline.plans.estimates import queries as estimates
from gateline.plans.feeds import queries as feeds
from gateline.plans.mailing import queries as mailing
from gateline.plans.models import queries as models
from gateline.plans.report import queries as report
from gateline.plans.snapshots import queries as snapshots
from gateline.plans.traceability import queries as traceability
from gateline.plans.trends import queries as trends
from gateline.streaming import queries as streaming

Query = Callable[..., DataFrame]

_MODULES = {
    "report": report,
    "mailing": mailing,
    "feeds": feeds,
    "audit": audit,
    "trends": trends,
    "checklists": checklists,
    "traceability": traceability,
    "snapshots": snapshots,
    "streaming": streaming,
    "estimates": estimates,
    "models": models,
}

QUERIES_BY_SUBJECT: dict[str, dict[str, Query]] = {
    subject: {
        name: member
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
    for subject, module in _MODULES.items()
}
QUERIES = {
    name: query
    for queries in QUERIES_BY_SUBJECT.values()
    for name, query in queries.items()
}


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
