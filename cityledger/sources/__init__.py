"""Readers and writers: explicit schemas, raw file formats, catalog tables and merged tables."""
