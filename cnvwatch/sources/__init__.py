"""Scans of the archive tables: layouts, listing, deliveries and file parsers."""
