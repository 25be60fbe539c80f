"""Named queries over a folder of Parquet tables (see ``lexigraph.sources.tables``).

Each query is a function ``(spark, folder) -> DataFrame``. Queries that run a file-based or
streaming job use a new work directory under ``spark.checkpoint.dir`` and return the output written
there. Link lists are returned as space-separated strings.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, where possible.
"""
