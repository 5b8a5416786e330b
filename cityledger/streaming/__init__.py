"""Structured Streaming jobs over directories of Parquet files.

Each job stores its checkpoint and output table under ``out_dir``. By default it processes the available data and
stops. Rerun with the same ``out_dir``, even after a crash, it resumes from the checkpoint without losing or
duplicating rows. No job uses a watermark, so late records are never dropped.
"""
