"""Readers and writers for feeds, CSV exports, databases, stored tables and single-file reports."""
