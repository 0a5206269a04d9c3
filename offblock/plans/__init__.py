"""Distributed execution utilities: snapshots, size-aware joins, running totals and stage tracking."""
