"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write data also accept an output directory. If it is omitted, they write to the
session's scratch directory, which is deleted when the application exits.
"""
