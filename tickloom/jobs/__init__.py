"""Batch jobs: each reads stored data, applies operators, and writes tables or files."""
