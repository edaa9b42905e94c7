"""Per-dataset cleaning transformations from raw string columns to typed DataFrames. They perform no file I/O.

String filters are applied before any casts so that they can be pushed down to the scan.
"""
