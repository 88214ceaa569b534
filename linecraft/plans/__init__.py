"""Named jobs: each takes (spark, input folder) and returns a DataFrame.

The input folder holds the landed tables as ``<name>.parquet``.  Jobs that
also write (exports, ingests, merges) take the output location as an argument.
"""
