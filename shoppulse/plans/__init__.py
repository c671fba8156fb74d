"""Whole jobs over a data folder: each function takes ``(spark, data_dir, ...)`` and returns a DataFrame.

Parameters such as a report date default to values derived from the data (never the wall
clock), so a run is reproducible. Beside each job sits a DuckDB statement of the same result,
named ``<JOB>_SQL``, which the tests run over the same Parquet files as an independent check.
"""
