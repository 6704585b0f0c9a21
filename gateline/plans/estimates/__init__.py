"""Approximate aggregations that use small, mergeable sketches to avoid shuffling a whole feed."""
