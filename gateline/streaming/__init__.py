"""Structured Streaming jobs.

Rows may arrive out of order and arbitrarily late, so no job sets a watermark. Once all input is
processed, a job's result is independent of micro-batch sizes and restarts.
"""
