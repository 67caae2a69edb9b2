"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
provide equivalent queries in plain DuckDB SQL, and the tests compare the results.
"""
