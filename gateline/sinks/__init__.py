"""Output sinks that are safe to retry after an interrupted run."""
