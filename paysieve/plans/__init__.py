"""Ready-to-run queries that take a session and a data directory (see `paysieve.sources.tables`) and return a DataFrame.

Queries that write data also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with an independent DuckDB SQL reference implementation for the tests.
"""
