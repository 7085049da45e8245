"""Structured Streaming jobs that keep tables up to date as files and messages arrive.

No job uses a watermark: meter data can arrive days late or with timestamps off by decades, and no rows
may be dropped. Each job resumes from its checkpoint without losing or duplicating rows. Queries with the
signature ``(spark, data_dir)`` stream all available files in a dataset and return the resulting table.
"""
