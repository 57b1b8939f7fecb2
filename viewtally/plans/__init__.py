"""Batch jobs that build and maintain stored tables.

Each job takes ``(spark, data_dir, out_dir)``. Tables are persisted under ``out_dir``, so later runs
with the same directory resume from them. If it is omitted, a run starts from scratch on shared
storage. ``run_day`` determines which originals count as recent and defaults to today in New York.
"""
