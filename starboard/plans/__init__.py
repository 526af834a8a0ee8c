"""Named queries over a warehouse directory. Each is a function of ``(spark, data_dir)``.

A companion ``<module>_sql`` module holds DuckDB reference SQL for the queries that can be
expressed in SQL. The tests compare the results of the two implementations.
"""
