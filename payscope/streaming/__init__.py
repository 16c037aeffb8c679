"""Incremental and streaming maintenance of the stage tables."""
