"""Streaming jobs that incrementally update stored tables as input files arrive.

Each job takes ``(spark, data_dir, out_dir)``, processes the files added since its last run with
that ``out_dir``, and returns. Late and out-of-order rows are never dropped, so watermarks cannot be
used to evict state. Jobs whose state grows with the record count therefore keep it in tables
organized by day, and access only the days in each batch. Spark's state store is used for
low-cardinality keys.

A run is a single micro-batch unless ``files_per_batch`` is set. Smaller batches lose less work on
failure, but each one rereads the stored days that its late records belong to.
"""
