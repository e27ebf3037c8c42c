"""Shared column expressions: row filters, calendar labels, rounding, keys, statistics."""
