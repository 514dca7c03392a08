"""Readers of the feeds: given tables, raw API documents, stage CSV files and requests."""
