"""Hotel operations on Spark: ingestion rules, data integrity jobs, room planning and reports.

Every job is a function that takes ``(spark, source, ...)`` and returns a DataFrame. ``source`` is
a directory of Parquet tables or a mapping from table name to DataFrame. :mod:`innledger.jobs`
lists the available jobs.
"""
