"""Job definitions. Each takes a SparkSession and a data folder, and returns a DataFrame.

Jobs that write output also take an output folder, which defaults to a new one under the session's
shared folder. Where a result can be expressed in SQL, a ``*_sql`` module has the DuckDB query.
"""
