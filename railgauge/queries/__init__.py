"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries that run a job create a new warehouse
in the shared directory; to use a persistent warehouse, call the job in :mod:`railgauge.plans` directly.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries. The tests compare their results.
"""
