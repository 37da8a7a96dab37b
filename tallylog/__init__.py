"""Enrichment, running counts and state migration for keyed message logs, on Spark."""

__version__ = "0.2.0"
