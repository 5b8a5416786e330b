"""Batch jobs, grouped by subject. ``sql/`` contains reference queries for most of them, used by the tests."""
