"""Incremental and streaming maintenance of readings-derived tables."""
