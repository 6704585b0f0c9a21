"""Feed ingestion, validation, profiling and archiving."""
