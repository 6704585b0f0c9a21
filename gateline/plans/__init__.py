"""Batch jobs, organized into one package per subject area.

In each package, ``queries`` runs the jobs against a directory of tables, and ``sql`` provides
independent DuckDB reference queries that the tests compare the results against.
"""
