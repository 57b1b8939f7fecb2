"""Viewing and ad-exposure analytics for a video service, built on PySpark.

Jobs live in ``plans``, ``reports``, ``models`` and ``streaming``. Each takes a SparkSession and the
input directory and returns a DataFrame. They are composed from ``operators`` (DataFrame to
DataFrame), ``functions`` (Column to Column) and ``sources`` (reading and writing tables).
"""
