"""Predefined queries over a directory of shop tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory is treated as read-only: a query that runs a job uses a new scratch warehouse and returns the job's
stored output. Where the result can be expressed in SQL, a query is followed by its DuckDB equivalent, which assumes
a UTC connection. This reference SQL favors readability over performance; the tests compare the two results.
"""
