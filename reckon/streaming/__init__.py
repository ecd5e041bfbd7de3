"""Incremental per-space counts over detail files appended as a stream."""
