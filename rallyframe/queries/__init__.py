"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Each ``<name>_sql`` module holds the DuckDB reference SQL for the queries in ``<name>``. The tests
compare their results.
"""
