"""Reports over the input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Unless a report says otherwise, raw viewing means on-demand records of known accounts, records are
not deduplicated, titles are compared in lower case, and values are not rounded.
"""
