"""Readers for source tables and raw feed files."""
