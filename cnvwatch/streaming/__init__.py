"""Incremental and streaming maintenance of the QC tables."""
