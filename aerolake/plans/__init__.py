"""Whole jobs: each reads a folder of source tables and returns one result DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds the source tables as Parquet.
The reporting date of the dashboards is ``AS_OF``.
"""
