"""Batch jobs: each reads stored tables, composes operators, and writes stored tables."""
