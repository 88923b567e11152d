"""Built-in queries. Each takes a SparkSession and a directory of tables stored as ``<name>.parquet``.

They run the plans and jobs for the reporting dates in ``periods``. Queries that write data use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. This reference SQL is written for
clarity rather than speed, and the tests compare each query's results against it.
"""
